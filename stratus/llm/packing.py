"""Pack tokenised documents into rows of fixed length for training.

Documents become token ids, and pieces of documents are packed by best-fit decreasing: the
longest piece first, each into the fullest row that still has room for it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import map_arrow, utf8
from stratus.sources.tables import load

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest run of blanks that the tokenizer gets at once; its splitting runs out of stack on very long ones.
MOST_BLANKS = 100_000
LONG_BLANKS = re.compile(rf"(?<!\s)\s{{{MOST_BLANKS},}}")
ROW_LENGTH = 2048
#: Tokens that a task packs together, which bounds its memory.
POOL_TOKENS = 4_000_000

PACKED = ("tokens binary, positions binary, segment_ends array<int>, doc_ids array<bigint>, "
          "doc_offsets array<bigint>")


class RoomTree:
    """Rows by the room left in them: a segment tree over capacities, for best-fit search."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove a row with the smallest room of at least ``least``; returns row and room."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces of each row, longest piece first; no piece may exceed ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = (len(rows), capacity)
            rows.append([])
        row, room = found
        rows[row].append(piece)
        if room > length:
            tree.add(row, room - length)
    return rows


def pack_pool(docs: list[tuple[int | None, np.ndarray]], row_length: int, pad: int) -> pa.RecordBatch:
    """Pack the tokens of some documents; documents above ``row_length`` are cut into pieces."""
    pieces = [(doc, start, tokens[start:start + row_length])
              for doc, tokens in docs for start in range(0, len(tokens), row_length)]
    rows = best_fit_decreasing(np.array([len(piece[2]) for piece in pieces], np.int64), row_length)
    columns: list[list] = [[], [], [], [], []]
    for row in rows:
        own = [pieces[k] for k in row]
        ends = np.cumsum([len(piece[2]) for piece in own])
        tokens, positions = np.full(row_length, pad, "<i4"), np.zeros(row_length, "<i4")
        tokens[:ends[-1]] = np.concatenate([piece[2] for piece in own])
        positions[:ends[-1]] = np.concatenate([np.arange(len(piece[2])) for piece in own])
        for column, value in zip(columns, (tokens.tobytes(), positions.tobytes(), [0, *ends.tolist()],
                                           [piece[0] for piece in own], [piece[1] for piece in own])):
            column.append(value)
    kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["tokens", "positions", "segment_ends", "doc_ids", "doc_offsets"])


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(text: str, encoder: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text; only runs of blanks beyond ``MOST_BLANKS`` are tokenised in parts."""
    cuts = [cut for run in LONG_BLANKS.finditer(text) for cut in range(run.start(), run.end(), MOST_BLANKS)]
    return np.concatenate([encoder.encode_to_numpy(text[start:end], disallowed_special=())
                           for start, end in zip([0, *cuts], [*cuts, len(text)])])


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], row_length: int = ROW_LENGTH,
                   end_token: int | None = None, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Rows of ``row_length`` token ids that hold all documents, each closed by ``end_token``.

    ``tokens`` and ``positions`` are little-endian 32-bit integers, one matrix row each; a
    position counts from 0 again where a segment starts.  ``segment_ends`` are the cumulative
    segment lengths from 0 on; what follows the last is padding with ``end_token``.  Segment
    ``k`` holds the tokens of ``doc_ids[k]`` from ``doc_offsets[k]`` on, so that ``unpack``
    restores every text.  ``end_token`` is the first id that ``ranks`` leaves free, if not given.

    Null and empty texts are packed as a single ``end_token``; repeated rows are packed each.  Each
    task packs its own documents in pools of about ``pool_tokens``, so nothing is shuffled.
    """
    end = max(ranks.values()) + 1 if end_token is None else end_token
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})
        pool, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                tokens = encode(text.as_py().decode("utf-8", "replace"), encoder)
                pool.append((doc.as_py(), np.append(tokens, end).astype("<i4")))
                held += len(tokens) + 1
                if held >= pool_tokens:
                    yield pack_pool(pool, row_length, end)
                    pool, held = [], 0
        if pool:
            yield pack_pool(pool, row_length, end)

    return map_arrow(docs.select(F.col("doc_id").cast("long"), utf8("text")), run, PACKED)


def unpack(packed: DataFrame) -> DataFrame:
    """The segments of packed rows: ``doc_id``, ``doc_offset`` and ``tokens`` as an array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["tokens"], "<i4")
                cuts = row["segment_ends"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["doc_offsets"], pa.int64()),
                     pa.array([tokens[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int32()))],
                    ["doc_id", "doc_offset", "tokens"])

    return map_arrow(packed, run, "doc_id long, doc_offset long, tokens array<int>")


def default_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` as packed rows of token ids."""
    return pack_documents(load(spark, folder, "documents"), default_ranks())
