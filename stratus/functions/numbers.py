"""Strict parsing of raw cell text into numbers, as JVM-side column expressions.

Spark's own string-to-double cast is lenient: it accepts ``1.5d``, ``inf`` and
surrounding spaces.  Readings must be a plain signed decimal (exponent
allowed), so every parse here is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw cell before it is judged.
WHITESPACE = " \t\r\n\f\u000b"

# A signed decimal number with an optional exponent: 12, -3.5, .5, 1.013E3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A signed decimal without exponent, as coordinates are written: 25.23457.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Texts naming a non-finite value.
NON_FINITE_TEXTS = ("NaN", "Infinity", "-Infinity")


def trimmed(col: Column) -> Column:
    """The cell text without leading or trailing white space."""
    return F.trim(col, F.lit(WHITESPACE))


def is_finite(col: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return (~F.isnan(col)) & (F.abs(col) < F.lit(float("inf")))


def parse_decimal(text: Column) -> Column:
    """The double a cell's trimmed text spells, or null when it is no number.

    Out-of-range decimals such as ``1e400`` parse to an infinity; callers
    test finiteness separately so that they can tell the two apart.
    """
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_plain_decimal(text: Column, low: float, high: float) -> Column:
    """A coordinate: a finite plain decimal within ``[low, high]``, else null."""
    t = trimmed(text)
    v = F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(v) & v.between(low, high), v)


def restore_decimal_point(v: Column) -> Column:
    """Undo a lost decimal point in a kelvin temperature.

    A value from 1000 up to (not including) 10^7 is divided by the power of
    ten that leaves three integer digits: 296523 -> 296.523, 2965.5 ->
    296.55, 1000 -> 100.  Other values pass unchanged.
    """
    return (F.when((v >= 1000) & (v < 1e4), v / 10.0)
            .when((v >= 1e4) & (v < 1e5), v / 100.0)
            .when((v >= 1e5) & (v < 1e6), v / 1000.0)
            .when((v >= 1e6) & (v < 1e7), v / 10000.0)
            .otherwise(v))
