"""Find benchmark passages in training documents, also where words were changed.

Spaced seeds: a mask lays over consecutive words and ignores some positions.  Words under a
mask are hashed; a document and a benchmark item with an equal hash are aligned there, and
the alignment is checked word by word, changed words allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import filter_texts, map_arrow, utf8
from stratus.sources.tables import load

#: Words under a 1 are hashed, words under a 0 ignored.  Whichever 2 of 13, 3 of 15, 4 of 20 or 5 of
#: 25 words are changed, one of the masks fits over the unchanged rest somewhere.  Every overlap of
#: ``MIN_OVERLAP`` and ``MIN_AGREEMENT`` holds such a stretch: one of 30 words or more has a half that agrees as well.
MASKS = ("10111001011", "1101001111", "11110111", "111000000010111", "111000101011", "11000001100111")
#: Words that a document must share with an item, in place, to be contaminated.
MIN_OVERLAP = 13
#: Shorter items count where they stand as a whole and unchanged; phrases of fewer words than this prove nothing.
MIN_ITEM = 5
#: Least share of equal words within an overlap.
MIN_AGREEMENT = 0.8
#: Benchmark items that are compared with the documents in one pass.
ITEMS_PER_PASS = 50_000
#: Seed hits of a document that are looked up together.
HITS_AT_ONCE = 100_000

WORDS = re.compile(r"\w+")
_TABLE_BITS = 22


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under ``mask`` from each position on."""
    found = np.zeros(max(0, len(words) - len(mask) + 1), np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            found = (found ^ words[place:place + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(31)
    return found


@dataclass
class BenchmarkIndex:
    """The seeds of a block of benchmark items.

    Words are numbered from 1 in ``numbers``; ``words`` holds those of all items end to end, and
    ``bounds`` where each of ``items`` starts.  For each mask, ``seeds`` holds its sorted hashes,
    their positions in ``words``, and a table of the hashes' highest bits for a fast first look.
    ``whole`` holds the items that are too short for seeds, by their numbers of words and hashes.
    """

    items: list
    numbers: dict[str, int]
    words: np.ndarray
    bounds: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    whole: dict[int, dict[int, list]]

    @classmethod
    def build(cls, items: list[tuple], min_overlap: int) -> BenchmarkIndex:
        """Index ``(item_id, text)`` rows; items shorter than ``min_overlap`` words are only found whole."""
        numbers: dict[str, int] = {}
        kept, words, bounds, whole = [], [], [0], {}
        for item, text in items:
            own = [numbers.setdefault(word, len(numbers) + 1) for word in WORDS.findall((text or "").lower())]
            if len(own) >= min_overlap:
                kept.append(item)
                words += own
                bounds.append(len(words))
            elif len(own) >= MIN_ITEM:
                [seed] = _seeds(np.array(own, np.uint64), "1" * len(own)).tolist()
                whole.setdefault(len(own), {}).setdefault(seed, []).append((item, own))
        words, bounds = np.array(words, np.uint64), np.array(bounds)
        seeds = []
        for mask in MASKS:
            hashes, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for start, end in zip(bounds, bounds[1:]):
                hashes.append(_seeds(words[start:end], mask))
                at.append(start + np.arange(len(hashes[-1])))
            order = np.argsort(all_hashes := np.concatenate(hashes), kind="stable")
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[all_hashes >> np.uint64(64 - _TABLE_BITS)] = True
            seeds.append((all_hashes[order], np.concatenate(at)[order], table))
        return cls(kept, numbers, words, bounds, seeds, whole)

    def alignments(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Item number and the document position of the item's first word, of all seed hits; the last ones first."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, (hashes, at, table) in zip(MASKS, self.seeds):
            own = _seeds(words, mask)
            places = np.flatnonzero(table[own >> np.uint64(64 - _TABLE_BITS)])
            first, last = (np.searchsorted(hashes, own[places], side) for side in ("left", "right"))
            places, first, hits = places[last > first], first[last > first], (last - first)[last > first]
            for start in range(0, len(places), HITS_AT_ONCE):
                block = slice(start, start + HITS_AT_ONCE)
                nth = np.arange(hits[block].sum()) - np.repeat(np.cumsum(hits[block]) - hits[block], hits[block])
                there = at[np.repeat(first[block], hits[block]) + nth]
                item = np.searchsorted(self.bounds, there, "right") - 1
                shift = np.repeat(places[block], hits[block]) - (there - self.bounds[item])
                found.append(np.unique(np.stack([item, shift], axis=1), axis=0))
        return [tuple(hit) for hit in np.unique(np.concatenate(found), axis=0)[::-1].tolist()]

    def found_whole(self, words: np.ndarray) -> Iterator[tuple]:
        """The first place of each short item that the document holds, as in ``overlaps``."""
        for length, items in self.whole.items():
            own = _seeds(words, "1" * length)
            hashes = np.fromiter(items, np.uint64, len(items))
            places = np.flatnonzero(np.isin(own, hashes))
            for seed, place in zip(*(part.tolist() for part in np.unique(own[places], return_index=True))):
                start = int(places[place])
                yield from ((item, start, length, length) for item, text in items[seed]
                            if text == words[start:start + length].tolist())

    def overlaps(self, text: bytes, min_overlap: int, agreement: float) -> list[tuple]:
        """Best overlap with each item: (item_id, start word, words, equal words)."""
        words = WORDS.findall(text.decode("utf-8", "replace").lower())
        words = np.fromiter((self.numbers.get(word, 0) for word in words), np.uint64, len(words))
        best: dict[int, tuple] = {}
        for item, shift in self.alignments(words):
            own = self.words[self.bounds[item]:self.bounds[item + 1]]
            if best.get(item, (0,))[0] == len(own):  # no overlap is better than the whole item
                continue
            start, end = max(0, shift), min(len(words), shift + len(own))
            equal = words[start:end] == own[start - shift:end - shift]
            # the longest stretch with enough equal words: one whose changed words do not outweigh them
            sums = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -agreement / (1 - agreement)))])
            firsts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-6)
            last = int((np.arange(len(sums)) - firsts).argmax())
            first = int(firsts[last])
            if last - first >= min_overlap:
                found = (int(equal[first:last].sum()), last - first, start + first)
                best[item] = max(best.get(item, found), found)
        return [*((self.items[item], start, length, same) for item, (same, length, start) in best.items()),
                *self.found_whole(words)]


def _passes(benchmark: DataFrame, min_overlap: int, items_per_pass: int) -> Iterator[BenchmarkIndex]:
    """Indexes of all benchmark items, in blocks of about ``items_per_pass`` items."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = max(1, -(-items.count() // items_per_pass))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex.build([tuple(row) for row in rows], min_overlap)


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP,
                       agreement: float = MIN_AGREEMENT, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, in part or whole.

    Returns ``doc_id``, ``item_id``, ``start_word`` and ``words`` of the longest overlap in the
    document, and ``equal_words`` in it.  Words are letters, digits and underscores in lower case,
    so punctuation, case and line breaks do not matter.  Items of fewer than ``min_overlap`` words, but at least
    ``MIN_ITEM``, count where a document holds all their words unchanged.  Documents without such an overlap, and
    null or empty texts on either side, give no row; repeated documents give a row each.  A
    benchmark larger than ``items_per_pass`` is compared in as many passes as it takes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    kind = benchmark.schema["item_id"].dataType
    found = None
    for index in _passes(benchmark, min_overlap, items_per_pass):
        def run(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            names = ["item_id", "start_word", "words", "equal_words"]
            for batch in batches:
                rows = [(doc.as_py(), *overlap) for doc, text in zip(batch.column(0), batch.column(1))
                        for overlap in index.overlaps(text.as_py(), min_overlap, agreement)]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(["doc_id", *names], row)) for row in rows])

        part = map_arrow(texts, run, f"doc_id long, item_id {kind.simpleString()}, start_word long, "
                                     "words long, equal_words long")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP,
                      agreement: float = MIN_AGREEMENT, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The documents that hold no benchmark passage, all columns unchanged.

    Null and empty texts hold none and stay, repeated rows are judged alike, and an empty benchmark drops nothing.
    """
    for index in _passes(benchmark, min_overlap, items_per_pass):
        def keep(texts: list[bytes], index: BenchmarkIndex = index) -> np.ndarray:
            return np.array([not index.overlaps(text, min_overlap, agreement) for text in texts])

        docs = filter_texts(docs, keep)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which items of the ``benchmark`` table."""
    return find_contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
