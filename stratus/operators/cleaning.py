"""Validation of raw reading cells.

Every feed has a rule made of two column functions: ``repair`` adjusts a
parsed number (temperature restores a lost decimal point) and ``accept``
decides whether the repaired number is kept.  The rules are plain Column
expressions, so cleaning stays inside whole-stage codegen; there is no
Python UDF on this path.

One reading gets exactly one verdict: either it is clean or it carries the
first reason it fails, in this order: ``bad_datetime``, ``empty``,
``not_finite``, ``not_a_number``, ``out_of_range``.  ``clean_readings`` and
``reading_rejects`` are the two halves of the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.clock import parse_utc
from stratus.functions.numbers import (DECIMAL_PATTERN, NON_FINITE_TEXTS, is_finite,
                                       restore_decimal_point, trimmed)

ColumnFn = Callable[[Column], Column]

DESCRIPTION_FEED = "weather_description"
MEASURES = ("temperature", "pressure", "humidity")
FEEDS = MEASURES + (DESCRIPTION_FEED,)

# Highest plausible temperature in kelvin; exactly this value is kept.
TEMPERATURE_LIMIT = 400.0
# Relative humidity bounds in percent, both inclusive.
HUMIDITY_BOUNDS = (0.0, 100.0)


@dataclass(frozen=True)
class Rule:
    """How one numeric feed's cells are repaired and accepted."""
    repair: ColumnFn
    accept: ColumnFn


def sql_rule(spark: SparkSession, name: str, accept: str, repair: str = "value") -> Rule:
    """A rule written in SQL, for callers who keep their rules as text.

    ``repair`` and ``accept`` are expressions of the number ``value``, which is null where a cell holds none.  They
    become the functions ``<name>_repair`` and ``<name>_accept`` of the session, in place of earlier ones of these
    names, which queries can call as well.  Spark inlines them, so cells are judged as with any other rule.
    """
    for part, kind, expression in (("repair", "DOUBLE", repair), ("accept", "BOOLEAN", accept)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}_{part}`(value DOUBLE) RETURNS {kind} RETURN {expression}")
    return Rule(repair=lambda v: F.call_function(f"`{name}_repair`", v), accept=lambda v: F.call_function(f"`{name}_accept`", v))


def temperature_rule(limit: float = TEMPERATURE_LIMIT) -> Rule:
    return Rule(repair=restore_decimal_point, accept=lambda v: v <= F.lit(limit))


def pressure_rule() -> Rule:
    return Rule(repair=lambda v: v, accept=lambda v: F.lit(True))


def humidity_rule(bounds: tuple[float, float] | None = HUMIDITY_BOUNDS) -> Rule:
    if bounds is None:
        return pressure_rule()
    low, high = bounds
    return Rule(repair=lambda v: v, accept=lambda v: v.between(low, high))


def default_rules() -> dict[str, Rule]:
    return {"temperature": temperature_rule(),
            "pressure": pressure_rule(),
            "humidity": humidity_rule()}


def judge(readings: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Add ``ts``, ``num`` (repaired number) and ``reason`` (null when clean).

    The cell is parsed once, in its own projection, and the verdicts refer
    to the parsed column: conditional branches are not shared by Spark's
    common-subexpression elimination, so inlining the parse into every
    branch would repeat the regular expressions many times per row.  All
    feeds are judged in the same pass; feeds without a rule are free text.
    """
    rules = default_rules() if rules is None else rules
    feed = F.col("feed")
    staged = readings.withColumns({"ts": parse_utc(F.col("datetime")),
                                   "_text": trimmed(F.col("value"))})
    staged = staged.withColumn("_parsed", F.when(F.col("_text").rlike(DECIMAL_PATTERN),
                                                 F.col("_text").try_cast("double")))
    parsed = F.col("_parsed")
    num = F.lit(None).cast("double")
    rejected = F.lit(False)
    for name, rule in rules.items():
        num = F.when(feed == name, rule.repair(parsed)).otherwise(num)
    staged = staged.withColumns({
        "num": num,
        "_non_finite": F.col("_text").isin(*NON_FINITE_TEXTS)
                        | (parsed.isNotNull() & ~is_finite(parsed))})
    value = F.col("num")
    for name, rule in rules.items():
        rejected = F.when(feed == name, ~rule.accept(value)).otherwise(rejected)
    reason = (F.when(F.col("ts").isNull(), F.lit("bad_datetime"))
              .when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty"))
              .when(~feed.isin(*rules.keys()) if rules else F.lit(True), F.lit(None))
              .when(F.col("_non_finite"), F.lit("not_finite"))
              .when(parsed.isNull(), F.lit("not_a_number"))
              .when(~is_finite(value), F.lit("not_finite"))
              .when(rejected, F.lit("out_of_range")))
    return staged.withColumn("reason", reason).drop("_text", "_parsed", "_non_finite")


def keep_rows(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``.

    Written as ``inline`` of a zero-or-one element array rather than as a
    filter: a filter on a computed verdict is pushed below the projections
    that compute it, copying the whole verdict expression into the filter
    and evaluating its regular expressions many times per row.  The
    generator reads the verdict column once, where it was computed.
    """
    row = F.struct(*columns)
    return df.select(F.inline(F.when(condition, F.array(row))))


def clean_with_rule(readings: DataFrame, feed: str, rule: Rule) -> DataFrame:
    """Validate one numeric feed's cells with a caller-chosen rule.

    Input rows need ``reading_id``, ``feed``, ``city``, ``datetime`` and
    ``value``; each ``reading_id`` should occur once.  Output: the kept
    readings as ``reading_id, city, ts, value`` with the repaired value.
    """
    judged = judge(readings.where(F.col("feed") == feed), {feed: rule})
    return keep_rows(judged, F.col("reason").isNull(),
                     ["reading_id", "city", "ts", F.col("num").alias("value")])


def clean_temperature(readings: DataFrame, limit: float = TEMPERATURE_LIMIT) -> DataFrame:
    return clean_with_rule(readings, "temperature", temperature_rule(limit)).distinct()


def clean_pressure(readings: DataFrame) -> DataFrame:
    return clean_with_rule(readings, "pressure", pressure_rule()).distinct()


def clean_humidity(readings: DataFrame,
                   bounds: tuple[float, float] | None = HUMIDITY_BOUNDS) -> DataFrame:
    return clean_with_rule(readings, "humidity", humidity_rule(bounds)).distinct()


def clean_descriptions(readings: DataFrame) -> DataFrame:
    """Description cells with a valid instant and non-empty text, untouched:
    no trimming or case folding, so ``Sky is Clear`` stays distinct."""
    judged = judge(readings.where(F.col("feed") == DESCRIPTION_FEED), {})
    return keep_rows(judged, F.col("reason").isNull(),
                     ["reading_id", "city", "ts", F.col("value").alias("description")]).distinct()


def clean_readings(readings: DataFrame, rules: dict[str, Rule] | None = None,
                   deduped: bool = False, keep: list[str] | tuple = ()) -> DataFrame:
    """Typed, validated observations of every feed, one per record.

    ``value`` holds the number of a measurement and is null for
    descriptions; ``description`` holds the text and is null otherwise.
    ``keep`` names further input columns to carry along.

    Redelivered copies are removed *after* judging: a verdict depends only
    on the row and copies are identical, so the result is the same, but the
    shuffle then carries compact typed rows and no rejected cell.  Pass
    ``deduped=True`` when each record already occurs once (or when repeated
    cells are meant to count, as in sheets and message blocks).
    """
    judged = judge(readings, rules)
    is_text = ~F.col("feed").isin(*(rules or default_rules()).keys())
    kept = keep_rows(judged, F.col("reason").isNull(),
                     ["reading_id", "feed", "city", "ts",
                      F.when(~is_text, F.col("num")).alias("value"),
                      F.when(is_text, F.col("value")).alias("description"), *keep])
    return kept if deduped else kept.distinct()


def reading_rejects(readings: DataFrame, rules: dict[str, Rule] | None = None,
                    deduped: bool = False) -> DataFrame:
    """Every reading the validators reject, with the first failing check;
    copies are removed after judging, like ``clean_readings``."""
    rejected = keep_rows(judge(readings, rules), F.col("reason").isNotNull(),
                         ["reading_id", "feed", "city", "datetime", "value", "reason"])
    return rejected if deduped else rejected.distinct()


def rejects_by_reason(rejects: DataFrame, readings: DataFrame) -> DataFrame:
    """Rejected readings per feed and reason against all readings of the feed.

    Both sides are aggregated to one row per feed (or feed and reason) before
    they meet, so the join is between two tiny tables.
    """
    rejected = (rejects.groupBy("feed", "reason")
                .agg(F.count_distinct("reading_id").alias("rejected")))
    totals = readings.groupBy("feed").agg(F.count_distinct("reading_id").alias("total"))
    return (rejected.join(totals, "feed", "left")
            .select("feed", "reason", "rejected", "total",
                    (F.col("rejected") / F.col("total")).alias("share")))


def reading_coverage(readings: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """How well each city reports each feed, per UTC month.

    One row per feed, city, year and month of a valid instant: ``readings``
    (clean records), ``hours`` and ``days`` (distinct UTC hours and days
    with at least one clean reading) and ``rejected`` (records with a valid
    instant that the validators reject).  Each record id counts once.  One
    aggregate with a map-side partial step; the distinct counts are per
    group, so a station sending a large share of the feed stays spread over
    its months.
    """
    judged = judge(readings, rules).where(F.col("ts").isNotNull())
    unique = judged.select("reading_id", "feed", "city", "ts", "reason").distinct()
    clean = F.col("reason").isNull()
    return (unique.groupBy("feed", "city", F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.count(F.when(clean, F.lit(1))).alias("readings"),
                 F.count_distinct(F.when(clean, F.date_trunc("hour", "ts"))).alias("hours"),
                 F.count_distinct(F.when(clean, F.to_date("ts"))).alias("days"),
                 F.count(F.when(~clean, F.lit(1))).alias("rejected")))
