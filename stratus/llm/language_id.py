"""Language identification with character language models.

One interpolated Kneser-Ney model of character 4-grams is trained for each language.  Words
are scored on their own, with blanks around them, so each distinct word of a batch is scored
once.  A document gets the language of the lowest cross-entropy per character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import filter_texts, in_fold, map_arrow, small_side, utf8
from stratus.session import scratch_path, write_and_read
from stratus.sources.tables import load

UNDETERMINED = "und"
#: Letters and numerals such as fractions, superscripts and Roman ones; digits, signs and blanks end a word.
WORDS = re.compile(r"[^\W\d_]+")
ORDER = 4
#: About how many labelled documents of each language the models are trained on.
TRAINING_DOCS = 1500
#: Documents scored at a time, which bounds a worker's memory.
BLOCK_DOCS = 500
#: A document is rejected when its cross-entropy exceeds, by more than this share, what this quantile
#: of passages of its length in its language stays below.
REJECT_QUANTILE = 0.99
REJECT_EXCESS = 0.4
#: Lengths of those passages in characters, and how many of one length a limit needs.
PASSAGE_LENGTHS = np.array([12, 25, 50, 100, 200, 400, 800, 1600])
LEAST_PASSAGES = 30
#: Labelled documents that a language needs before some of them set its limits instead of teaching.
LEAST_DOCS = 100

_SHIFT = np.uint64(16)


def letter_words(text: bytes) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = WORDS.findall(text.decode("utf-8", "replace").lower())
    if "".join(words).isalpha():
        return words
    return "".join(sign if sign.isalpha() else " " for sign in " ".join(words)).split()


def character_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram that ends at each character of each word and at the blank after it.

    Returns the grams, four 16-bit characters each with the last one lowest, and where each
    word's grams start.  Characters beyond 16 bits are folded into them.
    """
    codes = np.frombuffer("".join(f"   {word} " for word in words).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = (codes ^ (codes >> 16)).astype(np.uint64) & np.uint64(0xFFFF)
    grams = codes[3:] | codes[2:-1] << _SHIFT | codes[1:-2] << (_SHIFT * np.uint64(2)) | codes[:-3] << (_SHIFT * np.uint64(3))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 4
    starts = np.cumsum(lengths) - lengths
    inside = np.ones(len(codes), bool)
    for blank in range(3):
        inside[starts + blank] = False
    return grams[inside[3:]], starts - 3 * np.arange(len(words))


@dataclass
class CharacterModels:
    """Kneser-Ney models of several languages over the same sorted arrays of gram hashes.

    ``grams[n]`` and ``contexts[n]`` are sorted; the columns of ``probability[n]`` (0 where a
    language lacks the gram) and ``backoff[n]`` belong to ``languages``.
    """

    languages: list[str]
    grams: list[np.ndarray]
    probability: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: float

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length in bits of the last character of each gram, for each language."""
        found = np.full((len(grams), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            part = grams & np.uint64((1 << 16 * n) - 1)
            context = part >> _SHIFT
            weight = _rows(self.contexts[n - 1], self.backoff[n - 1], context, 1.0)
            known = _rows(self.grams[n - 1], self.probability[n - 1], part, 0.0)
            found = np.where(known > 0, known, weight * found)
        return -np.log2(found)


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Rows of ``values`` at ``wanted`` among the sorted ``keys``, ``missing`` elsewhere."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def kneser_ney(counts: pd.DataFrame) -> CharacterModels:
    """Fit the models from ``lang``, ``gram`` and ``n``, the counts of 4-grams."""
    languages = sorted(counts["lang"].unique())
    floor = 1.0 / (1 + len(np.unique(counts["gram"].to_numpy() & 0xFFFF)))
    fitted: dict[int, list[tuple]] = {n: [] for n in range(ORDER)}
    for language in languages:
        own = counts[counts["lang"] == language]
        grams, n = own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy().astype(float)
        levels = [(grams, n)]
        for order in range(ORDER - 1, 0, -1):  # below the top, count the characters seen before a gram
            shorter, kinds = np.unique(levels[0][0] & np.uint64((1 << 16 * order) - 1), return_counts=True)
            levels.insert(0, (shorter, kinds.astype(float)))
        for order, (keys, values) in enumerate(levels):
            keys, place = np.unique(keys, return_inverse=True)
            values = np.bincount(place, values)
            once, twice = (values == 1).sum(), (values == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, of = np.unique(keys >> _SHIFT, return_inverse=True)
            total, kinds = np.bincount(of, values), np.bincount(of)
            backoff = discount * kinds / total
            if order:
                lower_keys, lower = fitted[order - 1][-1][:2]
                below = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * order) - 1))]
            else:
                below = floor
            fitted[order].append((keys, (values - discount) / total[of] + backoff[of] * below, contexts, backoff))
    merged = [[], [], [], []]
    for order in range(ORDER):
        for keys_at, values_at, missing in ((0, 1, 0.0), (2, 3, 1.0)):
            union = np.unique(np.concatenate([part[keys_at] for part in fitted[order]]))
            merged[keys_at].append(union)
            merged[values_at].append(np.concatenate(
                [_rows(part[keys_at], part[values_at][:, None], union, missing) for part in fitted[order]], axis=1))
    return CharacterModels(languages, *merged, floor)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            words = letter_words(text.as_py())
            if words:
                grams, counts = np.unique(character_grams(words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(grams)), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))],
                    ["lang", "gram", "n"])


def score_texts(texts: list[bytes], models: CharacterModels) -> tuple[np.ndarray, np.ndarray]:
    """Total bits of each text under each language, and its number of scored characters."""
    index: dict[str, int] = {}
    codes: list[int] = []
    ends = [0]
    for text in texts:
        codes += [index.setdefault(word, len(index)) for word in letter_words(text)]
        ends.append(len(codes))
    if not codes:
        return np.zeros((len(texts), len(models.languages))), np.zeros(len(texts))
    words = list(index)
    grams, starts = character_grams(words)
    distinct, place = np.unique(grams, return_inverse=True)
    per_word = np.add.reduceat(models.bits(distinct)[place], starts)
    sizes = np.fromiter(map(len, words), np.float64, len(words)) + 1
    table = np.column_stack([per_word, sizes])[np.array(codes)]
    sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table, axis=0)])[np.array(ends)]
    totals = np.diff(sums, axis=0)
    return totals[:, :-1], np.round(totals[:, -1])


@dataclass
class LanguageJudge:
    """The models with ``limits``, the highest entropy accepted of each language and passage length."""

    models: CharacterModels
    limits: np.ndarray

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, entropy and acceptance of each text."""
        names = np.array([*self.models.languages, UNDETERMINED], dtype=object)
        bits, size = score_texts(texts, self.models)
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(best)), best]
        share = 1 / np.exp2(np.clip(lowest[:, None] - bits, -1000, 0)).sum(axis=1)
        known, size = size > 0, np.maximum(size, 1)
        # between two lengths the limit is between theirs; below the shortest it rises as means scatter
        place = np.interp(np.log(size), np.log(PASSAGE_LENGTHS), np.arange(len(PASSAGE_LENGTHS)))
        shorter, longer = (self.limits[best, side(place).astype(int)] for side in (np.floor, np.ceil))
        allowed = np.where(shorter == longer, shorter, shorter + (longer - shorter) * (place % 1))
        allowed = allowed * np.sqrt(np.maximum(1, PASSAGE_LENGTHS[0] / size))
        return (names[np.where(known, best, len(names) - 1)], np.where(known, share, 0.0), lowest / size,
                known & (lowest / size <= allowed))


def _predict(judge: LanguageJudge):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                language, score, entropy, accepted = judge(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(language, pa.string()), pa.array(score), pa.array(entropy),
                     pa.array(accepted)], ["doc_id", "lang_pred", "score", "entropy", "accepted"])

    return run


def _measure_passages(models: CharacterModels):
    """Entropy of the passages of (lang, text) rows, for each length; texts more like another language are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = letter_words(text.as_py())
                bits, sizes = score_texts([word.encode() for word in words], models)
                if not words or models.languages[bits.sum(axis=0).argmin()] != lang:
                    continue
                own, starts = bits[:, models.languages.index(lang)], np.cumsum(sizes) - sizes
                for number, length in enumerate(PASSAGE_LENGTHS):
                    of, whole = (starts // length).astype(int), int(sizes.sum() // length)
                    total, size = (np.bincount(of, values, whole)[:whole] for values in (own, sizes))
                    found = total[size > 0] / size[size > 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(found)), pa.repeat(number, len(found)), pa.array(found)],
                        ["lang", "length", "entropy"])

    return run


PREDICTION = "doc_id long, lang_pred string, score double, entropy double, accepted boolean"


def train_language_models(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageJudge | None:
    """Fit the models and their rejection limits on labelled documents.

    A sample of about ``docs_per_language`` documents of each language, chosen by a hash of
    ``doc_id``, bounds what the models are fitted on and their size.  A fifth of it is kept
    out of the counts and sets the limits: a high quantile of the cross-entropy of its passages in
    their own language, by length.  All documents of languages with fewer than ``LEAST_DOCS`` teach, and
    these languages have no limit.  Without any labelled letter there is no model.
    """
    spark = labelled.sparkSession
    known = labelled.where("lang IS NOT NULL").select(F.col("doc_id").cast("long"), "lang", "text")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), docs_per_language / F.count("*")).alias("share"),
                                       (F.count("*") >= LEAST_DOCS).alias("limited"))
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(small_side(shares), "lang").where(draw < F.col("share")).select(
        "doc_id", "lang", "limited", utf8("text").alias("text"))
    sample = write_and_read(sample, scratch_path(spark, "language-sample"))
    held = F.col("limited") & (F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(5)) == 0)
    counts = (map_arrow(sample.where(~held).select("lang", "text"), _count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    models = kneser_ney(counts)
    found = (map_arrow(sample.where(held).select("lang", "text"), _measure_passages(models),
                       "lang string, length long, entropy double")
             .groupBy("lang", "length").agg(F.percentile("entropy", F.lit(REJECT_QUANTILE)), F.count("*"))
             .orderBy("lang", "length").collect())
    limits = np.full((len(models.languages), len(PASSAGE_LENGTHS)), np.inf)
    for lang, length, entropy, passages in found:  # a length with too few passages takes the limit of the one below
        if passages >= LEAST_PASSAGES:
            limits[models.languages.index(lang), length:] = (1 + REJECT_EXCESS) * entropy
    return LanguageJudge(models, limits)


def identify_languages(docs: DataFrame, labelled: DataFrame,
                       docs_per_language: int = TRAINING_DOCS) -> DataFrame:
    """Language of every document: ``doc_id``, ``lang_pred``, ``score``, ``entropy``, ``accepted``.

    ``score`` is the share of the best language in the likelihood of all, so 1 is certain;
    ``entropy`` is in bits a character.  Texts that are null or have no letter get
    ``UNDETERMINED``, score 0, and are not accepted; neither are texts far less likely than
    their language's own.  Only ``labelled`` teaches languages; without any label every text is
    undetermined.  Repeated rows are answered each.
    """
    judge = train_language_models(labelled, docs_per_language)
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    if judge is None:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.lit(0.0).alias("entropy"), F.lit(False).alias("accepted"))
    return map_arrow(texts, _predict(judge), PREDICTION)


def keep_known_languages(docs: DataFrame, docs_per_language: int = TRAINING_DOCS) -> DataFrame:
    """The documents whose language is accepted, learned from their own ``lang`` column.

    Null texts and texts without a letter go, repeated rows are judged alike, and without any label no document stays.
    """
    judge = train_language_models(docs, docs_per_language)
    return docs.limit(0) if judge is None else filter_texts(docs, lambda texts: judge(texts)[3], BLOCK_DOCS)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; documents of fold 0 teach nothing."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, docs.where(~in_fold("doc_id", 0)))
    return found.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "lang_pred", "score", "accepted")
