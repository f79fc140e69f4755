"""The site attribute file: one line per city with its coordinates as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.numbers import parse_plain_decimal


def read_sites(sites: DataFrame) -> DataFrame:
    """One row per city; the line with the largest ``line_no`` wins.

    City names match exactly (case, spaces and accents count).  Coordinates
    are parsed from the winning line: a coordinate that is no plain decimal,
    not finite or out of range becomes null and the other one is kept.
    Planned as one hash aggregate with ``max_by``, so conflicting lines of a
    city are resolved map-side before the shuffle.
    """
    latest = (sites.groupBy("city")
              .agg(F.max_by(F.struct("line_no", "latitude", "longitude"),
                            F.col("line_no")).alias("w")))
    return latest.select(
        "city",
        F.col("w.line_no").alias("line_no"),
        parse_plain_decimal(F.col("w.latitude"), -90.0, 90.0).alias("latitude"),
        parse_plain_decimal(F.col("w.longitude"), -180.0, 180.0).alias("longitude"),
    )


def site_conflicts(sites: DataFrame) -> DataFrame:
    """Cities written on several lines: how many lines, how many coordinate
    variants, whether they conflict, and the line ``read_sites`` keeps."""
    grouped = (sites.groupBy("city")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_distinct("latitude", "longitude").alias("variants"),
                    F.max("line_no").alias("kept_line_no")))
    return (grouped.where(F.col("lines") > 1)
            .select("city", "lines", "variants",
                    (F.col("variants") > 1).alias("conflicting"),
                    "kept_line_no"))
