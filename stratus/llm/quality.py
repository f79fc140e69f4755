"""Document quality by pairwise ranking.

A Bradley-Terry model learns a score from preference pairs: of two labelled documents, the one
marked good should score higher, with a probability that is logistic in the difference of
their scores.  Scores are linear in a few features of the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import in_fold, map_arrow, utf8
from stratus.session import scratch_path, write_and_read
from stratus.sources.tables import load

#: Documents of the more frequent label that are compared in one block, and the fewest expected of the other one.
BLOCK_DOCS, BLOCK_RARE_DOCS = 128, 16
#: A document counts as good from this score on.
THRESHOLD = 0.3

#: Bytes by kind: upper and lower case ASCII letters, digits, line ends, sentence signs, other
#: signs, blanks; letters beyond ASCII are counted as lower case.
_KINDS = bytes(
    b"L"[0] if value >= 128 or chr(value).islower() else
    b"U"[0] if chr(value).isupper() else
    b"D"[0] if chr(value).isdigit() else
    b"N"[0] if value == 10 else
    b"."[0] if chr(value) in ".,;:'\"()?-" else
    b" "[0] if chr(value).isspace() else b"#"[0]
    for value in range(256))
_SENTENCE = re.compile(rb"[.!?\n]+")

FEATURES = ("length", "word_length", "upper", "digits", "signs", "marks", "plain_ends", "distinct_words",
            "repeated_pieces", "longest_run", "short_words", "long_words", "empty")


def features(text: bytes) -> list[float]:
    """Numbers that describe how a text is written, each between about 0 and 1; see ``FEATURES``."""
    words = text.split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    kinds = text.translate(_KINDS)
    signs, marks, upper = kinds.count(b"#"), kinds.count(b"."), kinds.count(b"U")
    letters = upper + kinds.count(b"L")
    pieces = [piece for piece in _SENTENCE.split(text) if len(piece) > 1]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = sum(word[-1:].isalnum() or word[-1] > 127 for word in words)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    n = len(words)
    return [min(1.0, np.log1p(n) / 10), min(1.0, lengths.mean() / 20), upper / max(letters, 1),
            kinds.count(b"D") / len(text), min(1.0, signs / n), min(1.0, marks / n), ends / n, len(set(words)) / n,
            1 - len(set(pieces)) / len(pieces) if pieces else 0.0, repeats / n, float((lengths <= 2).mean()),
            float((lengths >= 12).mean()), 0.0]


def _expand(rows: np.ndarray) -> np.ndarray:
    """The features and their square roots, so that a little of something can already count."""
    return np.concatenate([rows, np.sqrt(rows)], axis=1)


@dataclass
class QualityRanking:
    """Weights of the features, and the raw score that ``THRESHOLD`` stands for."""

    weights: np.ndarray
    cut: float
    scale: float

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        raw = _expand(np.array([features(text) for text in texts])) @ self.weights
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip((raw - self.cut) * self.scale + shift, -30, 30)))


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py()) for text in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                         [*batch.schema.names[:-1], "features"])


def _in_blocks(table: DataFrame, good: int, bad: int) -> DataFrame:
    """``better`` and ``worse``, the features of the documents to compare with each other, one row for each block.

    Every document is in a block.  Those of the rarer label are in several ones where they would not go round.
    """
    blocks = math.ceil(max(good, bad) / BLOCK_DOCS)
    copies = min(blocks, math.ceil(BLOCK_RARE_DOCS * blocks / min(good, bad)))
    first = F.xxhash64(F.lit(7), "doc_id")
    repeats = F.when(F.col("good") == (good < bad), F.lit(copies)).otherwise(1)
    dealt = table.select("good", "features", F.explode(F.transform(
        F.sequence(F.lit(0), repeats - 1), lambda k: F.pmod(F.pmod(first, F.lit(blocks)) + k, F.lit(blocks)))).alias("block"))
    return dealt.groupBy("block").agg(*[F.sort_array(F.collect_list(F.when(which, F.col("features")))).alias(name)
                                        for name, which in (("better", F.col("good")), ("worse", ~F.col("good")))]).drop("block")


def _loss_sums(weights: np.ndarray):
    """Number of pairs, slope and curvature of the logistic loss, summed over all pairs of the blocks of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, slope, curve = 0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for batch in batches:
            for block in zip(*batch.columns):
                better, worse = (_expand(np.array(side.as_py()).reshape(-1, len(FEATURES))) for side in block)
                difference = (better[:, None] - worse[None]).reshape(-1, len(weights))
                chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
                pairs += len(difference)
                slope += difference.T @ (1 - chance)
                curve += (difference * (chance * (1 - chance))[:, None]).T @ difference
        sums = np.concatenate([[pairs], slope, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["sums"])

    return run


def _raw_scores(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(_expand(rows) @ weights)], ["score"])

    return run


def train_quality(labelled: DataFrame) -> QualityRanking:
    """Learn the ranking from all rows with ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad)."""
    known = labelled.where("quality IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("double"), utf8("text").alias("text"))
    return fit_ranking(map_arrow(known, _with_features, "doc_id long, quality double, features array<double>"))


def fit_ranking(described: DataFrame) -> QualityRanking:
    """Fit the ranking to all rows with ``doc_id``, ``quality`` and the ``features`` of the text.

    Rows without a label teach nothing.  Good and bad documents are dealt to blocks, and within a block each good
    one is preferred to each bad one.  Scores are fitted to these preferences by logistic loss on their
    differences; tasks sum up the loss, and only the sums are brought together.  The cut is the quantile of the
    scores below which as many documents fall as are marked bad.
    """
    spark, size = described.sparkSession, 2 * len(FEATURES)
    table = write_and_read(described.where("quality IS NOT NULL").select("doc_id", (F.col("quality") > 0).alias("good"), "features"),
                           scratch_path(spark, "quality-features"))
    counts = dict(table.groupBy("good").count().collect())
    good, bad = counts.get(True, 0), counts.get(False, 0)
    if not good or not bad:  # nothing to prefer: everything is as the labels say
        return QualityRanking(np.zeros(size), -1.0 if good or not bad else 1.0, 3.0)
    blocks = write_and_read(_in_blocks(table, good, bad), scratch_path(spark, "quality-blocks"))
    weights = np.zeros(size)
    for _ in range(25):  # Newton's method with a small ridge
        sums = np.sum([row.sums for row in map_arrow(blocks, _loss_sums(weights), "sums array<double>").collect()], axis=0)
        pairs, slope, curve = max(sums[0], 1), sums[1:size + 1], sums[size + 1:].reshape(size, size)
        step = np.linalg.solve(curve / pairs + 1e-3 * np.eye(size), slope / pairs - 1e-3 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    share = bad / (good + bad)
    low, high = map_arrow(table.select("features"), _raw_scores(weights), "score double").agg(F.percentile_approx(
        "score", [max(0.0, share - 0.005), min(1.0, share + 0.005)], 100_000)).first()[0]
    return QualityRanking(weights, (low + high) / 2, 1.0)


def score_quality(docs: DataFrame, ranking: QualityRanking) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document; null texts are scored as empty ones.

    Only the text counts.  Repeated rows are answered each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking(batch.column(1).to_pylist()))],
                                             ["doc_id", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")), run,
                     "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; labels of documents of fold 0 teach nothing."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    labels = load(spark, folder, "labels").select("doc_id", "quality").where(~in_fold("doc_id", 0))
    # texts are described before they meet their labels, so that only a few numbers of each are shuffled
    taught = docs.where(~in_fold("doc_id", 0)).select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    described = map_arrow(taught, _with_features, "doc_id long, features array<double>")
    ranking = fit_ranking(described.join(labels, "doc_id"))
    return score_quality(docs, ranking).select(
        "doc_id", in_fold("doc_id", 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
