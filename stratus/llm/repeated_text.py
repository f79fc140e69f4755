"""Remove passages that an earlier document already has.

A window is a number of consecutive words.  To find equal windows without comparing all of them,
each window picks the seed, a shorter run of words, with the smallest hash in it.  Equal windows
pick equal seeds, so only windows around seeds that several documents share can repeat.  Where the
whole surroundings of a seed repeat, all windows with the seed do; only the remaining edges of
repeated passages are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import WordHashes, map_arrow, utf8
from stratus.session import bounded_broadcast, scratch_path, write_and_read
from stratus.sources.tables import load

WINDOW_WORDS = 50
SEED_WORDS = 20

#: Up to about so many numbers, tables with arrays of them are broadcast to the texts.
MOST_BROADCAST = 6_000_000

_STEP = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, np.uint64(base))
    found[:1] = 1
    return np.multiply.accumulate(found)


class RunHashes:
    """64-bit hashes of any runs of words of a text, from sums over its start."""

    def __init__(self, words: np.ndarray):
        self.back = _powers(pow(_STEP, -1, 1 << 64), len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_STEP, len(words)), dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))


def _find_seeds(window: int, seed: int):
    """The seeds of each text, with their hash and that of the words around them."""
    reach = window - seed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            columns: list[list] = [[np.zeros(0, np.int64)] for _ in range(4)]
            for doc, text in zip(batch.column(0), batch.column(1)):
                words = hashes.of(text.as_py().split())
                hashes.trim()
                if len(words) < window or not doc.is_valid:
                    continue
                runs, starts = RunHashes(words), np.arange(len(words) - seed + 1)
                seeds = runs.of(starts, starts + seed)
                picked = np.unique(sliding_window_view(seeds, reach + 1).argmin(axis=1) + np.arange(len(words) - window + 1))
                first, last = np.maximum(picked - reach, 0), np.minimum(picked + window, len(words))
                around = runs.of(first, last) ^ ((picked - first) * 4096 + last - first).astype(np.uint64)
                for column, values in zip(columns, (seeds[picked].view(np.int64), around.view(np.int64),
                                                    np.full(len(picked), doc.as_py()), picked)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                             ["seed", "around", "doc_id", "place"])

    return run


def _windows_with_seeds(window: int, seed: int):
    """Hash every window of a text that holds one of the given seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc, text, places in zip(*batch.columns):
                words = hashes.of(text.as_py().split())
                hashes.trim()
                starts = np.unique(places.values.to_numpy()[:, None] - np.arange(window - seed + 1))
                starts = starts[(starts >= 0) & (starts <= len(words) - window)]
                found = RunHashes(words).of(starts, starts + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.repeat(doc, len(starts)), pa.array(starts)],
                    ["hash", "doc_id", "place"])

    return run


def _for_texts(df: DataFrame, array: str) -> DataFrame:
    """``df``, a stored table with one row for each ``doc_id``, ready to be joined to the texts.

    Its size lies in the column ``array``.  Large tables never pass through the driver: texts and ``df`` are then
    dealt out by ``doc_id``, and only the part of ``df`` that belongs to a task is held in memory.
    """
    numbers = df.agg(F.sum(F.size(array) + 8)).first()[0] or 0  # a row takes the room of 8 more
    return F.broadcast(df) if numbers <= MOST_BROADCAST else df.hint("shuffle_hash")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Spans ``first`` to ``last`` (excluded) of words of ``doc_id`` that a smaller one holds as well.

    Each span is made of windows that also start in a document with a smaller ``doc_id``; spans of a
    document can overlap.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    seeds = write_and_read(map_arrow(texts, _find_seeds(window, seed),
                                     "seed long, around long, doc_id long, place long"), scratch_path(spark, "seeds"))
    shared = write_and_read(seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                            .where("a < b").select("seed"), scratch_path(spark, "shared-seeds"))
    seeds = write_and_read(seeds.join(bounded_broadcast(shared), "seed"), scratch_path(spark, "repeated-seeds"))

    # the first document with the same words around a seed, and whether the seed has other surroundings
    first = write_and_read(seeds.groupBy("seed", "around").agg(F.min("doc_id").alias("origin")),
                           scratch_path(spark, "origins"))
    varied = write_and_read(first.groupBy("seed").agg(F.min("origin").alias("a"), F.max("origin").alias("b"))
                            .where("a < b").select("seed"), scratch_path(spark, "varied-seeds"))
    placed = seeds.join(first, ["seed", "around"])
    whole = placed.where("doc_id > origin").select("doc_id", (F.col("place") - (window - seed)).alias("first"),
                                                   (F.col("place") + window).alias("last"))
    edges = write_and_read(placed.where("doc_id = origin").join(bounded_broadcast(varied), "seed", "left_semi")
                           .groupBy("doc_id").agg(F.collect_set("place").alias("places")), scratch_path(spark, "edges"))
    windows = write_and_read(
        map_arrow(texts.join(_for_texts(edges, "places"), "doc_id").select("doc_id", "text", "places"),
                  _windows_with_seeds(window, seed), "hash long, doc_id long, place long"), scratch_path(spark, "windows"))
    known = (windows.groupBy("hash").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"))
             .where("origin < latest").select("hash", "origin"))
    single = windows.join(known, "hash").where("doc_id > origin").select(
        "doc_id", F.col("place").alias("first"), (F.col("place") + window).alias("last"))
    return whole.union(single)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and adjoining spans of a document become one."""
    for batch in batches:
        merged = []
        for spans in batch.column(1):
            first, last = np.divmod(np.sort(spans.values.to_numpy()), 1 << 32)
            reached = np.maximum.accumulate(last)
            begins = np.flatnonzero(np.concatenate([[True], first[1:] > reached[:-1]]))
            merged.append((first[begins] << 32) + reached[np.append(begins[1:], len(first)) - 1])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, pa.list_(pa.int64()))], ["doc_id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*batch.columns):
            words = text.as_py().split()
            change = np.zeros(len(words) + 1, np.int64)
            if spans.is_valid:
                first, last = (np.minimum(place, len(words)) for place in np.divmod(spans.values.to_numpy(), 1 << 32))
                np.add.at(change, first, 1)
                np.add.at(change, last, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            rows.append((doc.as_py(), len(words), len(words) - len(kept), b" ".join([words[k] for k in kept])))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    A word goes if a window of ``window`` consecutive words that covers it also starts in a document
    with a smaller ``doc_id``.  Windows are judged on the given texts, not on what is left of them.
    ``kept`` has the remaining words in UTF-8, one blank between them.  Null texts have no words, texts
    shorter than a window are kept whole, and repeats within one document or between rows of one
    ``doc_id`` stay.
    """
    spans = repeated_spans(docs, window, seed).groupBy("doc_id").agg(
        F.collect_set(F.shiftleft(F.greatest("first", F.lit(0)), 32) + F.col("last")).alias("spans"))
    spans = write_and_read(map_arrow(spans, _merge_spans, "doc_id long, spans array<long>"),
                           scratch_path(docs.sparkSession, "repeated-spans"))
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    return map_arrow(texts.join(_for_texts(spans, "spans"), "doc_id", "left").select("doc_id", "text", "spans"), _cut,
                     "doc_id long, n_words long, n_removed long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents repeat, and the SHA-256 of the rest."""
    return remove_repeated_passages(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
