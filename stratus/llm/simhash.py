"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two fingerprints of 64 bits that differ in at most three bits differ in at most one bit
of one of their halves.  The 32 bits of a half are covered by anchors: the code words of
the perfect Hamming code of length 31, with the last bit free.  Every half lies within
distance 1 of an anchor (the covering radius), so a half at distance 1 from it lies within
distance 2 of that anchor.  Each fingerprint is therefore copied to every anchor within
distance 2 of each half, 34 at most, and fingerprints are compared per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.words import map_arrow, utf8
from stratus.session import bounded_broadcast, scratch_path, write_and_read
from stratus.sources.tables import load

#: Largest number of bits in which the anchors guarantee to find linked fingerprints.
MAX_DISTANCE = 3
#: Members of an anchor that one task compares; fuller anchors are split into pairs of parts.
ANCHOR_PART = 20_000

_ONES = np.uint64(1)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    A-Z count as lower case.  Fewer words than ``shingle`` form one shingle; a text without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, signed 64-bit ``fingerprint`` and ``text_hash`` of every document; null texts are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), batch.column(2)],
                                             ["doc_id", "fingerprint", "text_hash"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), utf8("text"), F.xxhash64("text")), run,
                     "doc_id long, fingerprint long, text_hash long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Xor of the positions, from 1, of the set bits among the low 31."""
    found = np.zeros(len(words), np.uint64)
    for position in range(1, 32):
        found ^= ((words >> np.uint64(position - 1)) & _ONES) * np.uint64(position)
    return found


def anchors_near(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within distance 2 of each half of each fingerprint: row numbers and anchor keys."""
    bit = np.concatenate([[0], 1 << np.arange(31)]).astype(np.uint64)
    rows, keys = [], []
    everyone = np.arange(len(prints))
    for half in (0, 1):
        part = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        syndrome = _syndromes(part)
        nearest = part ^ bit[syndrome]
        found = [(everyone, nearest), (everyone, nearest ^ np.uint64(1 << 31))]
        for first in range(1, 32):
            second = syndrome ^ np.uint64(first)
            two = np.flatnonzero(second > first)
            found.append((two, part[two] ^ bit[first] ^ bit[second[two]]))
        for row, key in found:
            rows.append(row)
            keys.append(key | np.uint64(half << 32))
    return np.concatenate(rows), np.concatenate(keys)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            prints = part.column(0).to_numpy(zero_copy_only=False)
            rows, keys = anchors_near(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(prints[rows]), part.column(1).take(pa.array(rows))],
                ["anchor", "fingerprint", "node"])


def spanning_links(prints: np.ndarray, nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which chains of close pairs connect, and no more
    than one for each fingerprint."""
    links = []
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            close = np.bitwise_count(prints[left] ^ prints[here]) <= distance
            if close.any():
                links += [(int(nodes[here]), int(x)) for x in nodes[left[close]]]
                reached += left[close].tolist()
                left = left[~close]
    return links


def _compare(distance: int):
    """Walk over rows sorted by anchor and part, comparing the members of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links_of(table: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], (table[1:, :2] != table[:-1, :2]).any(axis=1)]))
            ends = np.append(starts[1:], len(table))
            found = [link for start, end in zip(starts[ends > starts + 1], ends[ends > starts + 1])
                     for link in spanning_links(table[start:end, 2].view(np.uint64), table[start:end, 3], distance)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            if len(last):
                cut = last[-1] + 1
                yield links_of(np.concatenate([*held, rows[:cut]]))
                held = [rows[cut:]]
            elif held and (held[-1][-1, :2] != rows[-1, :2]).any():
                yield links_of(np.concatenate(held))
                held = [rows]
            else:
                held.append(rows)
        if held:
            yield links_of(np.concatenate(held))

    return run


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, part: int = ANCHOR_PART) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct fingerprints with a ``node`` each.  The links connect exactly the
    nodes that chains of close pairs connect, without listing all pairs of a group.  An anchor
    with more than ``part`` members is split: each pair of its parts is compared on its own.
    """
    if distance > MAX_DISTANCE:
        raise ValueError(f"the anchors find fingerprints up to {MAX_DISTANCE} bits apart")
    members = map_arrow(prints.select("fingerprint", "node"), _to_anchors,
                        "anchor long, fingerprint long, node long")
    full = (members.groupBy("anchor").count().where(F.col("count") > part)
            .select("anchor", F.ceil(F.col("count") / part).cast("int").alias("parts")))
    full = write_and_read(full, scratch_path(prints.sparkSession, "full-anchors"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = (members.join(full, "anchor", "left")
             .select("anchor", "fingerprint", "node", "parts", F.coalesce(own, F.lit(0)).alias("own"),
                     other.alias("other"))
             .select("anchor", (F.least("own", "other") * F.coalesce("parts", F.lit(1))
                                + F.greatest("own", "other")).cast("long").alias("pair"),
                     "fingerprint", "node"))
    return map_arrow(dealt.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair"),
                     _compare(distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``text_hash`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts that are null or hold
    no word have fingerprint 0 and are linked like others.  Repeated rows stay.  Equal
    fingerprints are compared once, so thousands of exact copies cost no more than one.
    """
    spark = docs.sparkSession
    prints = write_and_read(fingerprints(docs, shingle), scratch_path(spark, "fingerprints"))
    distinct = write_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                              .where("node IS NOT NULL"), scratch_path(spark, "distinct-fingerprints"))
    groups = connected_components(close_links(distinct, distance))
    named = (distinct.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "text_hash", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each group, that with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` and its text, one stays.  Where different texts share a
    ``doc_id``, each is judged on its own.  Rows without a ``doc_id`` stay.
    """
    spark = docs.sparkSession
    copies = (near_duplicate_groups(docs, shingle, distance).where("doc_id IS NOT NULL")
              .groupBy("doc_id", "text_hash").agg(F.min("component_id").alias("first"), F.count("*").alias("n")))
    copies = write_and_read(copies.where("doc_id != first OR n > 1"), scratch_path(spark, "near-duplicates"))
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    rows = docs.select(row, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    once = rows.join(bounded_broadcast(copies), ["doc_id", "text_hash"], "left_anti").select("doc.*")
    repeated = copies.where("doc_id = first")
    if repeated.isEmpty():
        return once
    kept = (rows.join(bounded_broadcast(repeated), ["doc_id", "text_hash"], "left_semi")
            .groupBy("doc_id", "text_hash").agg(F.first("doc").alias("doc")))
    return once.union(kept.select("doc.*"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of each document."""
    groups = near_duplicate_groups(load(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
