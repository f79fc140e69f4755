"""Small helpers shared by the text operators: words, hashes and batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import scratch_path, write_and_read

#: A word is a run of characters other than space and the ASCII control blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(text: Column | str) -> Column:
    """A text column as UTF-8 bytes, null as empty.  ``bytes.split()`` on it cuts
    at exactly the blanks of ``WORD_PATTERN``."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def in_fold(key: Column | str, fold: int, folds: int = 5) -> Column:
    """Whether a row belongs to one fold of a split by the checksum of its key."""
    column = F.col(key) if isinstance(key, str) else key
    checksum = F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary"))
    return (checksum % folds) == fold


class WordHashes(dict):
    """64-bit hashes of words, computed once per word while it is remembered.

    ``trim`` forgets everything once the memory bound is reached; the hashes stay
    the same, so this changes only speed.
    """

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` that hides empty input batches from ``function``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[bytes]], np.ndarray], block: int = 500) -> DataFrame:
    """The rows of ``docs`` whose texts ``keep`` approves, all columns unchanged.

    ``keep`` gets up to ``block`` texts in UTF-8, null as empty, and returns a mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                texts = part.column(part.schema.get_field_index("text")).cast(pa.binary()).fill_null(b"")
                yield part.filter(pa.array(keep(texts.to_pylist())))

    return docs.mapInArrow(run, docs.schema)


def small_side(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, computed once and ready to join: broadcast if it has at most ``most_rows`` rows,
    else written to shared storage and left to a shuffle join."""
    spark = df.sparkSession
    rows = df.limit(most_rows + 1).collect()
    if len(rows) <= most_rows:
        return F.broadcast(spark.createDataFrame(rows, df.schema))
    return write_and_read(df, scratch_path(spark, "joined-side"))
