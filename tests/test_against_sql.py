"""Every job that has a SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import json

import pytest

from compare import assert_same, duck_rows, spark_rows
from conftest import data_dir
from stratus.plans import incremental, jobs, publishing
from stratus.plans.sql import all_sql

STATEMENTS = all_sql()
MODULES = (jobs, publishing, incremental)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


# Columns holding numbers as text or JSON text, compared by parsed value.
TEXT_NUMBERS = {"result_cells": "value", "publish_results": "value", "results_report": "fields"}
JSON_TEXT = {"result_messages": "value"}


def _number(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _json_norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _json_norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_json_norm(x) for x in v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def _parsed_values(rows, column, parse):
    out = []
    for r in rows:
        v = r[column]
        if isinstance(v, tuple):
            v = tuple((k, _number(x)) for k, x in v)
        else:
            v = parse(v)
        out.append(r[:column] + (v,) + r[column + 1:])
    return out


@pytest.mark.parametrize("name", sorted(n for n in STATEMENTS if _job(n) is not None))
def test_job_matches_sql(spark, duck_sf0_01, name):
    df = _job(name)(spark, data_dir("sf0.01"))
    ours = spark_rows(df)
    theirs = duck_rows(duck_sf0_01, STATEMENTS[name])
    if name in TEXT_NUMBERS:
        column = df.columns.index(TEXT_NUMBERS[name])
        ours, theirs = _parsed_values(ours, column, _number), _parsed_values(theirs, column, _number)
    if name in JSON_TEXT:
        column = df.columns.index(JSON_TEXT[name])
        parse = lambda text: _json_norm(json.loads(text))
        ours, theirs = _parsed_values(ours, column, parse), _parsed_values(theirs, column, parse)
    assert [f.name for f in df.schema.fields] == duck_sf0_01.sql(STATEMENTS[name]).columns
    assert_same(ours, theirs, name)
