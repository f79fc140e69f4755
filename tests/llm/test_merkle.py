"""Merkle manifests, compared with trees that are built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stratus.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(leaves):
    """All levels of a tree, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 3])) for i in range(0, len(below), 3)])
    return levels


def path(leaves, index):
    steps = []
    for level in levels_of(leaves)[:-1]:
        begin = index - index % 3
        steps.append(("".join(level[begin:index]), "".join(level[index + 1:begin + 3])))
        index //= 3
    return steps


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 26, 27, 28, 82, 100])
def test_positions_follow_from_level_and_index(count):
    leaves = [digest(str(k)) for k in range(count)]
    levels = merkle.height(count)
    log = merkle.append_nodes(leaves, levels)
    tree = levels_of(leaves)
    assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
    for level, nodes in enumerate(tree):
        assert [log[merkle.log_position(level, index, count)] for index in range(len(nodes))] == nodes


def test_manifest_equals_trees_built_by_level(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "RUN", 9)
    sizes = {None: 1, "": 9, "b": 10, "B": 100, "é": 3, "z": 27}
    rows = [(group, key, digest(f"{group}{key}"), 5) for group, size in sizes.items() for key in range(size)]
    rows.append(("z", None, digest("no key"), 6))
    rows += [("é", 1, digest("é1"), 5)]
    found = merkle.manifest(spark.createDataFrame(rows, "source string, id long, leaf string, place int").repartition(5),
                            "source", "id").withColumn("folded", merkle.fold("leaf", "proof")).collect()
    trees = {group: [row[2] for row in sorted((row for row in rows if row[0] == group),
                                              key=lambda row: (row[1] is not None, row[1] or 0, row[2]))] for group in sizes}
    groups = [None] + sorted((group for group in sizes if group is not None), key=str.encode)
    subroots = [levels_of(trees[group])[-1][0] for group in groups]
    root = levels_of(subroots)[-1][0]
    assert len(found) == len(rows)
    for row in found:
        assert (row["root"], row["folded"]) == (root, root)
        assert row["subroot"] == subroots[groups.index(row["source"])]
        steps = [tuple(step) for step in row["proof"]]
        own = [path(trees[row["source"]], index) for index, leaf in enumerate(trees[row["source"]]) if leaf == row["leaf"]]
        assert steps in [one + path(subroots, groups.index(row["source"])) for one in own]


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("é", "-")], "x string, y string")
    found = [row[0] for row in rows.select(merkle.row_digest("x", "y")).collect()]
    assert found == [digest(text) for text in ("1:a1:b", "2:ab0:", "2:ab-", "-2:ab", "2:é1:-")]


def test_altered_rows_do_not_fit_the_root(spark):
    rows = spark.range(40).select(F.lit("s").alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = merkle.manifest(rows, "g", "id").withColumn("other", F.sha2(F.lit("other"), 256))
    assert proved.where(merkle.fold("other", "proof") == F.col("root")).isEmpty()
    assert merkle.manifest(rows.limit(0), "g", "id").collect() == []
