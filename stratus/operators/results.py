"""Publishing query results: flat text lines, keyed cells and messages.

A result store keeps each result as cells addressed by (result, row_key,
family, qualifier) with a version per load.  Here that store is a plain
Parquet table of cell versions: merging a load is a union plus a
``max_by`` per cell, deleting is an anti join, and the report view is a
group-by on the row key.  All of it runs as ordinary Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_KEYS = ["result", "row_key", "family", "qualifier"]
STORED_CELLS = ("result string, row_key string, family string, qualifier string, value string, version long, "
                "load long")
MEASURE_FAMILIES = ("temperature", "pressure", "humidity")


def _num_text(c: Column) -> Column:
    """A double as text that parses back to the same double."""
    return c.cast("string")


# --------------------------------------------------------------------------
# flat text lines
# --------------------------------------------------------------------------

def escape_name(name: Column) -> Column:
    """A name without commas, for a line of fields: ``\\c`` stands for a comma, ``\\b`` for ``\\``."""
    return F.replace(F.replace(name, F.lit("\\"), F.lit("\\b")), F.lit(","), F.lit("\\c"))


def unescape_name(text: Column) -> Column:
    """The name that ``escape_name`` wrote."""
    return F.replace(F.replace(text, F.lit("\\c"), F.lit(",")), F.lit("\\b"), F.lit("\\"))


def query1_lines(q1: DataFrame) -> DataFrame:
    """``year,[c1, c2]`` per year."""
    return q1.select(F.concat(F.col("year").cast("string"), F.lit(",["),
                              F.array_join(F.transform("cities", escape_name), ", "), F.lit("]")).alias("value"))


def query2_lines(q2: DataFrame) -> DataFrame:
    """``country,year,month,mean,std,min,max`` with the measure kept aside."""
    return q2.select("measure", F.concat_ws(
        ",", escape_name(F.col("country")), F.col("year").cast("string"), F.col("month").cast("string"),
        _num_text(F.col("mean")), _num_text(F.col("stddev")),
        _num_text(F.col("min")), _num_text(F.col("max"))).alias("value"))


def query3_lines(q3: DataFrame) -> DataFrame:
    """``country,city,gap2017,pos2017,gap2016,pos2016``."""
    return q3.select(F.concat_ws(
        ",", escape_name(F.col("country")), escape_name(F.col("city")), _num_text(F.col("gap")), F.col("position").cast("string"),
        _num_text(F.col("previous_gap")), F.col("previous_position").cast("string")).alias("value"))


def write_result_lines(q1: DataFrame, q2: DataFrame, q3: DataFrame, path: str) -> dict[str, str]:
    """Write the three results as text under ``path``: ``query1``,
    ``query2/measure=<m>`` (one output per measure) and ``query3``.

    ``path`` must be new; a rerun writes to a new folder and readers take
    the newest, so no earlier output is ever deleted.  Returns the folder of
    each result."""
    out = {k: f"{path}/{k}" for k in ("query1", "query2", "query3")}
    query1_lines(q1).write.text(out["query1"])
    query2_lines(q2).write.partitionBy("measure").text(out["query2"])
    query3_lines(q3).write.text(out["query3"])
    return out


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines under ``path`` that are not blank, and the path of their file."""
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select("value", F.col("_metadata.file_path").alias("file")).where(F.trim("value") != ""))


def _fields(count: int) -> Column:
    """The fields of a line; a line with another number of them stops the job instead of getting lost."""
    fields = F.split("value", ",")
    message = F.concat(F.lit(f"not {count} fields: "), F.col("value"))
    return F.when(F.size(fields) == count, fields).otherwise(F.raise_error(message).cast("array<string>"))


def read_query1_lines(spark, path: str) -> DataFrame:
    """Parse ``year,[c1, c2]`` lines, splitting at the first comma only."""
    t = _lines(spark, path)
    parts = F.split("value", ",", 2)
    inner = F.regexp_replace(F.regexp_replace(parts[1], r"^\[", ""), r"\]$", "")
    return t.select(parts[0].try_cast("int").alias("year"),
                    F.when(inner == "", F.array().cast("array<string>"))
                    .otherwise(F.transform(F.split(inner, ", "), unescape_name)).alias("cities"))


def read_query2_lines(spark, path: str) -> DataFrame:
    """Parse the seven-field monthly statistics lines of every measure."""
    f = F.col("fields")
    return _lines(spark, path).withColumn("fields", _fields(7)).select(
        F.regexp_extract("file", "/measure=([^/]+)/", 1).alias("measure"), unescape_name(f[0]).alias("country"), f[1].try_cast("int").alias("year"),
        f[2].try_cast("int").alias("month"), f[3].try_cast("double").alias("mean"),
        f[4].try_cast("double").alias("stddev"), f[5].try_cast("double").alias("min"),
        f[6].try_cast("double").alias("max"))


def read_query3_lines(spark, path: str) -> DataFrame:
    """Parse the six-field seasonal gap lines."""
    f = F.col("fields")
    return _lines(spark, path).withColumn("fields", _fields(6)).select(
        unescape_name(f[0]).alias("country"), unescape_name(f[1]).alias("city"), f[2].try_cast("double").alias("gap"),
        f[3].try_cast("int").alias("position"), f[4].try_cast("double").alias("previous_gap"),
        f[5].try_cast("int").alias("previous_position"))


# --------------------------------------------------------------------------
# keyed cells
# --------------------------------------------------------------------------

def _cells(df: DataFrame, result: str, row_key: Column,
           cells: list[tuple[str, str, Column]]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                             v.cast("string").alias("value")) for fam, q, v in cells])
    return (df.select(row_key.alias("row_key"), F.inline(arr))
            .where(F.col("value").isNotNull())
            .select(F.lit(result).alias("result"), "row_key", "family", "qualifier", "value"))


def query1_cells(q1: DataFrame) -> DataFrame:
    return _cells(q1, "query1", F.col("year").cast("string"), [
        ("cities", "list", F.concat(F.lit("["), F.array_join("cities", ", "), F.lit("]")))])


def query2_cells(q2: DataFrame) -> DataFrame:
    """Row key ``country_year_month`` (month unpadded); ``country_info`` from
    every measure's rows, so a month with one measure still has its labels."""
    key = F.concat_ws("_", "country", F.col("year").cast("string"), F.col("month").cast("string"))
    info = _cells(q2.select("country", "year", "month").distinct(), "query2", key, [
        ("country_info", "country", F.col("country")),
        ("country_info", "year", F.col("year").cast("string")),
        ("country_info", "month", F.col("month").cast("string"))])
    arr = F.array(*[F.struct(F.lit(q).alias("qualifier"), _num_text(F.col(c)).alias("value"))
                    for q, c in (("mean", "mean"), ("devstd", "stddev"), ("min", "min"), ("max", "max"))])
    stats = (q2.select(key.alias("row_key"), F.col("measure").alias("family"), F.inline(arr))
             .select(F.lit("query2").alias("result"), "row_key", "family", "qualifier", "value"))
    return info.unionByName(stats)


def query3_cells(q3: DataFrame) -> DataFrame:
    key = F.concat_ws("_", "country", F.col("position").cast("string"))
    return _cells(q3, "query3", key, [
        ("country_city", "country", F.col("country")),
        ("country_city", "city", F.col("city")),
        ("2017_datas", "abs_mean_diff", _num_text(F.col("gap"))),
        ("2017_datas", "position", F.col("position").cast("string")),
        ("2016_datas", "abs_mean_diff", _num_text(F.col("previous_gap"))),
        ("2016_datas", "position", F.col("previous_position").cast("string"))])


def result_cells(q1: DataFrame, q2: DataFrame, q3: DataFrame) -> DataFrame:
    """The three results laid out as (result, row_key, family, qualifier, value)."""
    return query1_cells(q1).unionByName(query2_cells(q2)).unionByName(query3_cells(q3))


def with_version(cells: DataFrame, version: int, load: int) -> DataFrame:
    """Stamp a load of cells with its version (milliseconds) and load number."""
    return cells.select(*CELL_KEYS, "value", F.lit(version).cast("long").alias("version"),
                        F.lit(load).cast("long").alias("load"))


def store_load(existing: DataFrame | None, load: DataFrame, replace: bool = False) -> DataFrame:
    """All stored cell versions after a load: the new load is appended to the
    history, or replaces it entirely when ``replace``."""
    if existing is None or replace:
        return load
    return existing.unionByName(load)


def current_cells(versions: DataFrame) -> DataFrame:
    """The latest version of every cell; equal versions go to the later load.

    One aggregate on the cell key with ``max_by``; partial aggregation keeps
    the shuffle to one row per cell and input split.
    """
    w = F.max_by(F.struct("value", "version"), F.struct("version", "load"))
    return (versions.groupBy(*CELL_KEYS).agg(w.alias("w"))
            .select(*CELL_KEYS, F.col("w.value").alias("value"), F.col("w.version").alias("version")))


def cells_with_last_load(versions: DataFrame) -> DataFrame:
    """The latest value of every cell and ``load_no``, the last load that held it."""
    return versions.groupBy(*CELL_KEYS).agg(
        F.max_by("value", F.struct("version", "load")).alias("value"), F.max("load").cast("int").alias("load_no"))


def upsert_result_cells(existing: DataFrame | None, load: DataFrame, replace: bool = False) -> DataFrame:
    """Merge a new load into the stored cells; the newest version of a cell
    wins and cells only in the stored table survive unless ``replace``."""
    return current_cells(store_load(existing, load, replace))


def lookup_result_cells(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Current value of many cells at once: a semi join of the cell table
    against the distinct requested keys, then the latest version of each."""
    keys = requests.select(*CELL_KEYS).distinct()
    return current_cells(versions.join(keys, CELL_KEYS, "left_semi"))


def _one_per_version(versions: DataFrame) -> DataFrame:
    """One row per cell and version; of a version written twice, the later load's."""
    return versions.groupBy(*CELL_KEYS, "version").agg(F.max_by("value", "load").alias("value"))


def result_history(versions: DataFrame) -> DataFrame:
    """Every version of each cell as a map, plus the latest value.  A version
    written twice for the same cell keeps the value of the later load."""
    return (_one_per_version(versions).groupBy(*CELL_KEYS)
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("version", "value"))))
                 .alias("versions"),
                 F.max_by("value", "version").alias("latest")))


def retract_result_cells(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Delete rows, families or the newest version of single cells.

    A target with null family removes the whole row; with a family and null
    qualifier, that family of the row; with both, only the largest version
    of that cell.  Each kind is an anti join on its own key columns.
    """
    versions = _one_per_version(versions)
    t = targets.select(*CELL_KEYS).distinct()
    rows = t.where(F.col("family").isNull()).select("result", "row_key")
    fams = t.where(F.col("family").isNotNull() & F.col("qualifier").isNull()).select(
        "result", "row_key", "family")
    cols = t.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    newest = (versions.join(cols, CELL_KEYS, "left_semi")
              .groupBy(*CELL_KEYS).agg(F.max("version").alias("version")))
    kept = (versions.join(rows, ["result", "row_key"], "left_anti")
            .join(fams, ["result", "row_key", "family"], "left_anti")
            .join(newest, CELL_KEYS + ["version"], "left_anti"))
    return kept.select(*CELL_KEYS, "version", "value")


def results_report(cells: DataFrame, result: str, family: str | None = None) -> DataFrame:
    """A result read back as records in ascending binary row-key order.

    ``fields`` maps ``family:qualifier`` to the cell value.  Selecting a
    measure family of ``query2`` brings its ``country_info`` cells along.
    """
    c = cells.where(F.col("result") == result)
    if family is not None:
        fams = [family]
        if result == "query2" and family in MEASURE_FAMILIES:
            fams.append("country_info")
        keys = c.where(F.col("family") == family).select("row_key").distinct()
        c = c.where(F.col("family").isin(*fams)).join(keys, "row_key", "left_semi")
    return (c.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.concat_ws(":", "family", "qualifier"), F.col("value")))).alias("fields"))
            .orderBy("row_key"))


# --------------------------------------------------------------------------
# messages
# --------------------------------------------------------------------------

def result_messages(q1: DataFrame, q2: DataFrame, q3: DataFrame) -> DataFrame:
    """One keyed JSON message per result row, in the message-queue layout
    ``topic, key, value``; the key is the row's result-cell row key."""
    m1 = q1.select(F.lit("query1").alias("topic"), F.col("year").cast("string").alias("key"),
                   F.to_json(F.struct("year", "cities")).alias("value"))
    m2 = q2.select(F.lit("query2").alias("topic"),
                   F.concat_ws("_", "country", F.col("year").cast("string"),
                               F.col("month").cast("string")).alias("key"),
                   F.to_json(F.struct(*q2.columns)).alias("value"))
    m3 = q3.select(F.lit("query3").alias("topic"),
                   F.concat_ws("_", "country", F.col("position").cast("string")).alias("key"),
                   F.to_json(F.struct(*q3.columns)).alias("value"))
    return m1.unionByName(m2).unionByName(m3)
