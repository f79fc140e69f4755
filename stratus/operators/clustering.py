"""Clustering sites by raw (latitude, longitude) with Euclidean k-means.

Fitting uses Spark ML's distributed k-means.  Cluster numbers are made
stable by ordering the centres by (latitude, longitude).  Assignment needs
only the ``k`` centres, a table bounded by ``k`` rather than by the data:
they are turned into a literal array and every site picks its nearest
centre with JVM-side array functions, so no join with the centres and no
Python UDF is planned.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["latitude", "longitude"]
DEFAULT_K = 2
DEFAULT_ITERATIONS = 5
DEFAULT_SEED = 7


def usable_sites(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _vectors(sites: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(usable_sites(sites))


def fit_site_clusters(sites: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_ITERATIONS,
                      seed: int = DEFAULT_SEED) -> KMeansModel | None:
    """Fit k-means on the sites with both coordinates; None when there are none."""
    if usable_sites(sites).isEmpty():
        return None
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", initMode="k-means||")
    return km.fit(_vectors(sites))


def model_centres(spark: SparkSession, model: KMeansModel | None) -> DataFrame:
    """The model's centres as ``cluster, latitude, longitude``, numbered in
    (latitude, longitude) order."""
    pts = sorted((float(c[0]), float(c[1])) for c in (model.clusterCenters() if model else ()))
    return spark.createDataFrame([(i, lat, lng) for i, (lat, lng) in enumerate(pts)],
                                 "cluster int, latitude double, longitude double")


def assign_site_clusters(sites: DataFrame, centres: DataFrame) -> DataFrame:
    """Each usable site's nearest centre (ties to the smaller cluster) and
    its Euclidean distance in raw degrees."""
    rows = centres.orderBy("cluster").collect()
    arr = F.array(*[F.struct(F.lit(int(r["cluster"])).alias("cluster"),
                             F.lit(float(r["latitude"])).alias("lat"),
                             F.lit(float(r["longitude"])).alias("lng")) for r in rows]
                  ).cast("array<struct<cluster: int, lat: double, lng: double>>")
    scored = F.transform(arr, lambda c: F.struct(
        (F.pow(F.col("latitude") - c["lat"], 2) + F.pow(F.col("longitude") - c["lng"], 2)).alias("d2"),
        c["cluster"].alias("cluster")))
    best = F.array_min(scored)
    return usable_sites(sites).select(
        "city", best["cluster"].alias("cluster"), F.sqrt(best["d2"]).alias("distance"))


def site_cluster_cost(assigned: DataFrame) -> DataFrame:
    """Number of assigned sites and their within-cluster sum of squares."""
    return assigned.agg(F.count(F.lit(1)).alias("sites"),
                        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("cost"))


def save_and_reload(model: KMeansModel, path: str) -> KMeansModel:
    """Save the model to the new folder ``path`` and load it back.

    Each save goes to a folder of its own rather than replacing an earlier
    model in place, so a failed save never destroys the previous model."""
    model.write().save(path)
    return KMeansModel.load(path)
