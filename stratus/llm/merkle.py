"""Merkle manifests of datasets: one root digest for all rows and a short proof for each.

Leaves are digests of rows.  Every ``ARITY`` neighbouring nodes become one node above until one is left.
Nodes are kept in the order in which they are completed, children before their parent, as an append-only
log.  Where a node stands in that log follows from its level and index alone, so proofs are read from
it without searching.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.ordering import number_within
from stratus.llm.words import map_arrow
from stratus.session import scratch_path, write_and_read

ARITY = 3
#: Levels that one builder completes; its leaves are an aligned run of ``ARITY ** LEVELS``.
LEVELS = 7
RUN = ARITY ** LEVELS

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of some values, each written with its length so that none can run into the next; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def log_position(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree over ``leaves`` leaves holds node ``index`` of ``level``.

    A node is completed by the last leaf below it, after that leaf's parents on lower levels.  Before
    that leaf stand all earlier leaves and one node for every full run of leaves that they form.
    """
    leaf = min((index + 1) * ARITY ** level, leaves) - 1
    position, full = leaf + level, leaf // ARITY
    while full:
        position += full
        full //= ARITY
    return position


def height(leaves: int) -> int:
    """Levels above the leaves until a single node is left."""
    levels = 0
    while ARITY ** levels < leaves:
        levels += 1
    return levels


def append_nodes(leaves: list[str], levels: int) -> list[str]:
    """The log of a tree: its nodes in the order of their completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        complete(level + 1, sha256("".join(children).encode()).hexdigest())

    for leaf in leaves:
        complete(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def proof(log: list[str], index: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """The digests beside the path from leaf ``index`` to the top, level by level."""
    steps = []
    for level in range(levels):
        begin, width = index - index % ARITY, -(-leaves // ARITY ** level)
        beside = [log[log_position(level, other, leaves)] if other != index else None
                  for other in range(begin, min(begin + ARITY, width))]
        own = index - begin
        steps.append({"left": "".join(beside[:own]), "right": "".join(beside[own + 1:])})
        index //= ARITY
    return steps


def _build_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the nodes of each aligned run; a run that is a whole tree ends at its root."""
    for batch in batches:
        levels, logs = [], []
        for digests, alone in zip(batch.column("digests").to_pylist(), batch.column("alone").to_pylist()):
            levels.append(height(len(digests)) if alone else LEVELS)
            logs.append(append_nodes(digests, levels[-1]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("tree", "run", "alone")), pa.array(map(len, batch.column("digests"))),
             pa.array(levels, pa.int32()), pa.array(logs, pa.list_(pa.string()))],
            ["tree", "run", "alone", "leaves", "levels", "log"])


def build_logs(leaves: DataFrame) -> list[DataFrame]:
    """The node logs of many trees; ``leaves`` has ``tree``, ``place`` from 0 on, and ``digest``.

    Each table holds ``tree, run, alone, leaves, levels, log``, one row for each aligned run of leaves.  The
    next table is built over the last nodes of runs, for the trees that have several; the last has only whole trees.
    """
    spark, key = leaves.sparkSession, leaves.schema["tree"].dataType.simpleString()
    tables, nodes = [], leaves
    while True:
        runs = (nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("run"))
                .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes")))
        sizes = nodes.groupBy("tree").agg((F.max("place") < RUN).alias("alone")).withColumnRenamed("tree", "of")
        runs = runs.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).select(
            "tree", "run", "alone", F.transform("nodes", lambda node: node["digest"]).alias("digests"))
        logs = write_and_read(map_arrow(runs, _build_logs, f"tree {key}, run long, alone boolean, leaves long, "
                                                           "levels int, log array<string>"),
                              scratch_path(spark, "merkle-log"))
        tables.append(logs)
        nodes = logs.where("not alone").select("tree", F.col("run").alias("place"),
                                               F.element_at("log", -1).alias("digest"))
        if nodes.isEmpty():
            return tables


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1).to_pylist()[0]
            count, above = one["leaves"], one["above"] or []
            found = [proof(one["log"], leaf, count, one["levels"]) + above for leaf in range(count)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([one["tree"]] * count, batch.schema.field("tree").type),
                 pa.array(range(one["run"] * RUN, one["run"] * RUN + count), pa.int64()),
                 pa.array([one["top"]] * count, pa.string()), pa.array(found, steps)],
                ["tree", "place", "top", "proof"])


def extract_proofs(logs: list[DataFrame]) -> DataFrame:
    """``tree, place, top, proof`` for every leaf of the trees in ``logs``, ``top`` being the root of its tree.

    Runs get the proof of their last node from the table above and are then unfolded where they stand.
    """
    key = logs[0].schema["tree"].dataType.simpleString()
    found = None
    for table in reversed(logs):
        table = table.withColumn("top", F.when(F.col("alone"), F.element_at("log", -1)))
        if found is None:
            table = table.withColumn("above", F.lit(None).cast(PROOF))
        else:
            above = found.select(F.col("tree").alias("of"), "place", F.col("top").alias("its_top"),
                                 F.col("proof").alias("above"))
            table = (table.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("run") == F.col("place"))
                                & ~F.col("alone"), "left").withColumn("top", F.coalesce("top", "its_top")))
        found = map_arrow(table.select("tree", "run", "leaves", "levels", "log", "top", "above"), _proofs,
                          f"tree {key}, place long, top string, proof {PROOF}")
    return found


def fold(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Merkle root and proofs of ``leaves``, whose column ``leaf`` holds the digests of rows.

    Each value of ``group`` has a tree over its leaves in ascending ``key``; the roots of these trees, in ascending
    order of ``group``, are the leaves of one tree on top.  All columns are returned, with ``subroot``, ``root``
    and ``proof``, whose steps lead from the leaf through the subroot to the root.

    Nulls come first, in groups as in keys, and rows with equal keys are ordered by leaf.  No rows give no rows.
    Leaves are numbered by ranges and hashed in aligned runs, so a group may hold most of the rows.
    """
    spark = leaves.sparkSession
    placed = number_within(leaves, group, [key, "leaf"])
    logs = build_logs(placed.select(F.col(group).alias("tree"), "place", F.col("leaf").alias("digest")))
    subroots = logs[0].where("alone")
    for table in logs[1:]:
        subroots = subroots.unionByName(table.where("alone"))
    subroots = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"),
                               F.element_at("log", -1).alias("digest"))
    subroots = number_within(subroots, "tree", ["group"])
    upper = (extract_proofs(build_logs(subroots)).withColumnRenamed("place", "at")
             .join(subroots.select("place", "group"), F.col("at") == F.col("place"))
             .select("group", F.col("top").alias("root"), F.col("proof").alias("upper")))
    upper = write_and_read(upper, scratch_path(spark, "merkle-roots"))
    lower = extract_proofs(logs).withColumnRenamed("place", "at")
    return (placed.join(lower, F.col(group).eqNullSafe(F.col("tree")) & (F.col("place") == F.col("at")))
            .join(upper, F.col(group).eqNullSafe(F.col("group")))
            .select(*(placed[name] for name in leaves.columns), F.col("top").alias("subroot"), "root",
                    F.concat("proof", "upper").alias("proof")))
