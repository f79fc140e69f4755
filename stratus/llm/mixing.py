"""Mix documents of several sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.words import small_side, word_count
from stratus.sources.tables import load

#: Steps into which the draws of a source are counted to place its cut.
DRAW_STEPS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   most_repeats: float = 3) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``.  Sources in
    code point order, null last, get ``weights`` in turn, and share the words of all
    sources by weight.  No target exceeds ``most_repeats`` times its source's size; what
    is above is shared again by weight among the others until no target is above.

    The shares that come out are ``level * weight`` up to each source's limit, so the
    level is found directly: with sources in order of limit per weight, it is the highest
    of "words left after the sources before, per weight left".  Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = (sizes
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
              .withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size")))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (limits
            .withColumn("left", left / F.sum("weight").over(onward))
            .withColumn("level", F.max("left").over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def with_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3,
                seed: int = 17) -> DataFrame:
    """How often the mix emits each document: the row as struct ``doc``, then ``size``,
    ``source_size``, ``target`` and ``copies``.

    A source's repetition rate is its target over its size.  Each document is taken
    ``floor(rate)`` times, plus once more by a draw hashed from ``seed`` and ``doc_id``,
    with the rate's fraction as its probability.  The draw's cut is placed on the counted
    draws of the source, so that the extra words, and not just their expectation, come to
    that fraction up to about one document.

    Null texts have size 0, a null source is a source like any other, and a source without
    any word keeps each document once.  Repeated rows get the same number of copies.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sized = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), "source",
                        word_count("text").alias("size"),
                        F.floor(draw * DRAW_STEPS).cast("int").alias("step"))
    counted = sized.groupBy("source", "step").agg(F.sum("size").alias("words"))
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = targets.select(F.col("source").alias("name"), "source_size", "target",
                             F.floor(rate).alias("times"),
                             ((rate - F.floor(rate)) * F.col("source_size")).alias("extra"))
    same_source = F.col("source").eqNullSafe(F.col("name"))
    so_far = F.sum("words").over(Window.partitionBy("name").orderBy("step"))
    cuts = (counted.join(targets, same_source)
            .withColumn("miss", F.abs(so_far - F.col("extra")))
            .groupBy("name", "source_size", "target", "times", "extra")
            .agg(F.min(F.struct("miss", (F.col("step") + 1).alias("cut"))).alias("best"))
            .select("name", "source_size", "target", "times",
                    F.when(F.col("best.miss") < F.col("extra"), F.col("best.cut")).otherwise(0).alias("cut")))
    copies = F.col("times") + (F.col("step") < F.col("cut")).cast("int")
    return (sized.join(small_side(cuts), same_source)
            .select("doc", "size", "source_size", "target", copies.cast("int").alias("copies")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3,
                  seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, in its own columns."""
    return (with_copies(docs, weights, most_repeats, seed)
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of the ``documents`` table."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "source")
    return with_copies(docs).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")
