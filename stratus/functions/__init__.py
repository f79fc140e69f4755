"""Column expressions shared by the operators; all run JVM-side."""

from stratus.functions.clock import local_time, parse_utc
from stratus.functions.numbers import parse_decimal, restore_decimal_point

__all__ = ["local_time", "parse_utc", "parse_decimal", "restore_decimal_point"]
