"""Comparing result rows as multisets, with a tolerance for float sums."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row

REL_TOL = 1e-9


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def _shape(row):
    """The row with every float replaced by a marker, for grouping."""
    if isinstance(row, float):
        return "<f>"
    if isinstance(row, tuple):
        return tuple(_shape(x) for x in row)
    return row


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(row)


def assert_same(left, right, label=""):
    """Equal as multisets; floats may differ by a relative 1e-9."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return
    only_l = sorted((a - b).elements(), key=_sort_key)
    only_r = sorted((b - a).elements(), key=_sort_key)
    groups_l, groups_r = {}, {}
    for r in only_l:
        groups_l.setdefault(_shape(r), []).append(r)
    for r in only_r:
        groups_r.setdefault(_shape(r), []).append(r)
    ok = groups_l.keys() == groups_r.keys()
    if ok:
        for k, rows in groups_l.items():
            other = list(groups_r[k])
            if len(rows) != len(other):
                ok = False
                break
            for r in rows:
                hit = next((i for i, o in enumerate(other) if _close(r, o)), None)
                if hit is None:
                    ok = False
                    break
                other.pop(hit)
            if not ok:
                break
    if not ok:
        raise AssertionError(f"{label}: {len(left)} vs {len(right)} rows; "
                             f"only left {only_l[:8]}; only right {only_r[:8]}")
