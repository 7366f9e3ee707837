"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a target in words. Whole epochs of the source come first; the
rest of the target is a weighted sample: each document draws an exponential key,
scaled down by its quality weight, and the documents with the smallest keys are
taken until their words fill the rest (Efraimidis and Spirakis, 2006). The draw
is a hash of the document's id, so reruns take the same documents.

Null and empty texts have size 0 and are never taken. A null source is a source
of its own, last in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.quality_rules import SPACES
from feedlens.llm.tables import read_table, saved

#: Intervals that each source's sampling keys are counted in; one task sorts one interval.
INTERVALS = 4096


def n_words(text: Column) -> Column:
    """Words of ``text`` between ASCII white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def lower_case_share(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the share of lower-case letters among a text's characters.

    Letters of scripts without case count as well, with their vowel signs and other marks.
    """
    letters = F.length(text) - F.length(F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}]+", ""))
    return F.coalesce(F.greatest(F.lit(0.05), letters / F.nullif(F.length(text), F.lit(0))), F.lit(0.05))


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words, divided among the sources by weight.

    ``weights`` repeat over the sources in code point order. A target stops at
    ``most_epochs`` times its source's size; what it leaves is divided again
    among the others by weight. That settles in one pass over the sources in
    order of size per weight: each source stops only if an equal division of
    what is left, over it and all later ones, would exceed its size.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The tables from here on have one row per source.
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    limit = F.col("source_size") * most_epochs
    full = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = weighed.withColumns(
        {
            "limit": limit,
            "left": F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum(limit).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "open": F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    ).withColumn("stops", F.col("limit") * F.col("open") <= F.col("left") * F.col("weight"))
    # Words per weight for the sources that do not stop: what was left at the first of them.
    rate = F.max(F.when(~F.col("stops"), F.struct(F.col("open"), (F.col("left") / F.col("open")).alias("rate"))))
    return level.select(
        "source",
        "source_size",
        F.when(F.col("stops"), F.col("limit"))
        .otherwise(F.col("weight") * rate.over(everything)["rate"])
        .alias("target"),
    )


def with_sampling_key(docs: DataFrame, quality: Column) -> DataFrame:
    """``docs`` with ``key``, its exponential draw over ``quality``, and the ``interval`` that holds the key."""
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = docs.withColumn("key", -F.log(draw) / quality)
    return keyed.withColumn("interval", F.floor(F.col("key") / (1 + F.col("key")) * INTERVALS).cast("int"))


def sampling_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``epochs``, ``cut_interval`` and ``cut_key``: where each source's sample ends.

    ``keyed`` has ``source, size, key, interval``. The sample takes every earlier
    interval and, in ``cut_interval``, the keys up to ``cut_key``. Its last document is one of
    which at least half fits, so a source misses its target by half a document at most.

    Words are summed over the intervals first, so only the interval in which the sample ends is sorted.
    """
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    parts = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    sums = keyed.groupBy("source", "interval").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    started = sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    ends = started.alias("s").join(
        parts.alias("p"),
        F.col("s.source").eqNullSafe(F.col("p.source"))
        & (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words")),
        "right",
    ).select("p.*", F.coalesce("interval", F.lit(-1)).alias("cut_interval"), F.coalesce("start", F.lit(0)).alias("start"))
    inside = keyed.alias("k").join(
        ends.alias("e"),
        F.col("k.source").eqNullSafe(F.col("e.source")) & (F.col("k.interval") == F.col("e.cut_interval")),
    ).select("e.source", "key", "size", "start", "rest")
    before = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    cuts = inside.withColumn("fits", middle <= F.col("rest")).groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("key"))).alias("cut_key")
    )
    return ends.alias("e").join(cuts.alias("c"), F.col("e.source").eqNullSafe(F.col("c.source")), "left").select(
        "e.source", "source_size", "target", "epochs", "cut_interval", F.coalesce("cut_key", F.lit(-1.0)).alias("cut_key")
    )


def _copies() -> Column:
    sampled = (F.col("interval") < F.col("cut_interval")) | (
        (F.col("interval") == F.col("cut_interval")) & (F.col("key") <= F.col("cut_key"))
    )
    return (F.col("epochs") + sampled.cast("int")).cast("int")


def _plan(docs: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> tuple[DataFrame, DataFrame]:
    """Each document's size and sampling key, without its text, and its source's cuts."""
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), lower_case_share(F.col("text")).alias("q"))
    keyed = saved(with_sampling_key(sized, F.col("q")).drop("q"), "mix-keys")
    return keyed, saved(sampling_cuts(keyed, source_targets(keyed, weights, share, most_epochs)), "mix-cuts")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, with all their columns.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Repeated rows are taken together,
    and rows without a word never.
    """
    docs = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    _, cuts = _plan(docs, weights, share, most_epochs)
    keyed = with_sampling_key(
        docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), lower_case_share(F.col("text"))
    ).select("row", "source", "key", "interval")
    mixed = keyed.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), _copies()))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix takes: 150% of the corpus, sources weighing 3, 1, 2 in turn."""
    keyed, cuts = _plan(read_table(spark, base_dir, "documents"), weights=(3, 1, 2), share=1.5, most_epochs=2)
    return keyed.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), "d.source"
    )
