"""Session helpers: shared scratch storage and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Shared folders of applications whose settings name none, by application id.
_named_folders: dict[str, str] = {}


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job here relies on.

    Observation instants are UTC wall-clock values kept as ``timestamp_ntz``;
    a UTC session zone keeps calendar functions on them unambiguous.  Streams
    keep their state in RocksDB, on disk, as some of it grows with the stream.  All
    state stores of an executor share one bounded memory; else each of them, one for
    every shuffle partition and stateful step, would take write buffers and caches of its own.
    Nor do they set disk space aside for their logs, and those of ended streams are closed within seconds.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "400")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    spark.conf.set("spark.sql.streaming.stateStore.maintenanceInterval", "10s")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  All sessions of an application use the same one:
    that of the application's settings, else the one that a session names first.
    Only a local application without that setting gets a fresh temporary folder.
    """
    context = spark.sparkContext
    path = context.getConf().get(CHECKPOINT_KEY) or _named_folders.get(context.applicationId)
    if not path:
        path = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
        if not path:
            if not context.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_KEY} must name shared storage on a cluster")
            path = tempfile.mkdtemp(prefix="stratus-")
        _named_folders[context.applicationId] = path
    return path


def stable_path(spark: SparkSession, name: str) -> str:
    """The path ``name`` under the shared folder, the same in every run."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one written table."""
    return stable_path(spark, f"{name}-{uuid.uuid4().hex}")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when no row was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def attempt_token() -> str:
    """A token that sorts after every token made earlier, for one write."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def append_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one attempt at writing batch ``batch_id`` to the table at ``path``.

    Every attempt lands in its own ``batch=<id>/attempt=<token>`` partition
    and nothing is overwritten or deleted; ``latest_attempts`` hides the
    earlier attempts of a batch that was replayed.
    """
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .withColumn("attempt", F.lit(attempt_token()))
     .write.mode("append").partitionBy("batch", "attempt").parquet(path))


def latest_attempts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest attempt of every batch, with columns ``schema`` and ``batch``.

    There are none when no row was ever written."""
    if read_if_stored(spark, path) is None:
        return spark.createDataFrame([], f"{schema}, batch long")
    rows = spark.read.schema(f"{schema}, batch long, attempt string").parquet(path)
    newest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(bounded_broadcast(newest), ["batch", "attempt"], "left_semi").drop("attempt")


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    ``limit(max_rows + 1).count()`` stops reading once the bound is exceeded,
    so the check is cheap even when the table turns out large.  Beyond the
    bound the frame is returned unhinted and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new path ``path`` and return the table read back.

    Writing cuts the lineage: later stages read the stored files instead of
    recomputing the plan, and a lost executor only loses its own files.
    """
    spark = df.sparkSession
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).schema(df.schema).load(path)
