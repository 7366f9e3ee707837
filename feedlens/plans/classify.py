"""The taxonomy classifier: clean, score three text variants, select, stage.

For each entry the title, the content and both together are scored against
the whole taxonomy; each scored variant keeps the labels whose cosine score
lies in the top ``percent`` of that text's score range. The work runs in the
entry's own partition, so after the latest-version shuffle of ``read_entries``
nothing else is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.encoders import Encoder, HashedBagOfWords, embedding
from feedlens.operators.entries import topic_labels, variant_texts
from feedlens.operators.similarity import TopicMatrix, topic_matrix, variant_bands, variant_label_counts
from feedlens.sources.schemas import VARIANT_COLUMNS
from feedlens.sources.tables import EmptyTaxonomyError

HASHED = HashedBagOfWords()
DEFAULT_PERCENT = 10

# Short column prefix of each variant in the scored working form.
VARIANTS = (("feed_title", "t"), ("feed_content", "c"), ("feed_title_and_content", "tc"))


def taxonomy_matrix(topics: DataFrame, encoder: Encoder, label_col: str = "label") -> TopicMatrix:
    """Embed every whole topic string and broadcast the labelled vectors.

    With ``label_col`` 'topic', the whole topics stand in place of their labels. Raises ``EmptyTaxonomyError`` on an empty taxonomy.
    """
    if topics.isEmpty():
        raise EmptyTaxonomyError("the taxonomy is empty: at least one topic is needed")
    labelled = topic_labels(topics).withColumn("vector", embedding("topic", encoder))
    return topic_matrix(topics.sparkSession, labelled, label_col=label_col)


def match_variants(
    cleaned: DataFrame, matrix: TopicMatrix, encoder: Encoder, percent: float = DEFAULT_PERCENT
) -> DataFrame:
    """Add, per variant prefix ``p``, ``p_scored``, ``p_stored`` and ``p_matches``, and ``t_n_scored``.

    ``p_matches`` is the ranked ``array<struct<label, score, topic_id>>``, empty for
    unscored variants; ``t_n_scored`` is how many topics scored the title.
    """
    texts = variant_texts()
    cols = []
    for name, p in VARIANTS:
        _, stored, scored = texts[name]
        cols += [scored.alias(f"{p}_scored"), stored.alias(f"{p}_stored")]
    bands = variant_bands(matrix, encoder, F.col("title_text"), F.col("content_text"), percent)
    df = cleaned.select("*", *cols, bands.alias("_bands"))
    return df.select(
        *[c for c in df.columns if c != "_bands"],
        *[matrix.matches("_bands", f"{p}_").alias(f"{p}_matches") for _, p in VARIANTS],
        F.col("_bands.t_n_scored").alias("t_n_scored"),
    )


def wide_results(
    matched: DataFrame, model_name: str, run_date: dt.date | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """One scored-staging row per entry: cleaned texts and aligned label and score arrays (``extra`` columns kept)."""
    date_col = F.lit(run_date) if run_date is not None else F.current_date()
    out = [
        F.col("entry_id"),
        F.col("t_stored").alias("feed_title"),
        F.lit(model_name).alias("model_name"),
        F.col("c_stored").alias("feed_content"),
        F.col("tc_stored").alias("feed_title_and_content"),
    ]
    for (_, _, topics_col, scores_col), (_, p) in zip(VARIANT_COLUMNS, VARIANTS):
        m = F.col(f"{p}_matches")
        out.append(F.transform(m, lambda x: x["label"]).alias(topics_col))
        out.append(F.transform(m, lambda x: x["score"]).alias(scores_col))
    out.append(date_col.cast("date").alias("created_at"))
    return matched.select(*out, *extra)


def long_results(matched: DataFrame) -> DataFrame:
    """One row per entry, scored variant and selected label, with rank and topic id."""
    per_variant = F.array(
        *[
            F.struct(F.lit(name).alias("content_type"), F.col(f"{p}_matches").alias("matches"))
            for name, p in VARIANTS
        ]
    )
    return (
        matched.select("entry_id", F.inline(per_variant))
        .select("entry_id", "content_type", F.posexplode("matches").alias("pos", "m"))
        .select(
            "entry_id",
            "content_type",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("m.label").alias("label"),
            F.col("m.score").alias("score"),
            F.col("m.topic_id").alias("topic_id"),
        )
    )


def classify(
    cleaned: DataFrame,
    topics: DataFrame,
    encoder: Encoder = HASHED,
    percent: float = DEFAULT_PERCENT,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Classify cleaned entries against the whole taxonomy: one wide staging row per entry.

    Unscored variants (cleaned content '') get empty arrays. ``model_name`` is
    the encoder's name and ``created_at`` the run date (today by default).
    """
    matched = match_variants(cleaned, taxonomy_matrix(topics, encoder), encoder, percent)
    return wide_results(matched, encoder.name, run_date)


def label_impact(cleaned: DataFrame, before: TopicMatrix, after: TopicMatrix, encoder: Encoder = HASHED) -> DataFrame:
    """Per entry and scored variant, the labels lost and gained when taxonomy ``after`` replaces ``before``.

    Both lists are sorted; variants with the same labels give no row.
    """
    bands = cleaned.select("entry_id", *[
        variant_bands(m, encoder, F.col("title_text"), F.col("content_text"), DEFAULT_PERCENT).alias(name)
        for name, m in (("_before", before), ("_after", after))
    ])
    variants = []
    for name, p in VARIANTS:
        old, new = [F.coalesce(F.col(f"{b}.{p}_labels"), F.array().cast("array<string>")) for b in ("_before", "_after")]
        variants.append(F.struct(
            F.lit(name).alias("content_type"), F.array_sort(F.array_except(old, new)).alias("lost"),
            F.array_sort(F.array_except(new, old)).alias("gained")))
    rows = bands.select("entry_id", F.inline(F.array(*variants)))
    return rows.filter((F.size("lost") > 0) | (F.size("gained") > 0))


def band_sweep(
    cleaned: DataFrame, matrix: TopicMatrix, encoder: Encoder = HASHED, percents: Sequence[int] = (0, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Per entry, scored variant and percent: the threshold and distinct labels kept."""
    counts = variant_label_counts(matrix, encoder, F.col("title_text"), F.col("content_text"), percents)
    steps = F.array(*[F.lit(int(p)) for p in percents])
    variants = F.array(*[
        F.struct(F.lit(name).alias("content_type"),
                 F.arrays_zip(steps, F.col(f"_counts.{p}_n_labels"), F.col(f"_counts.{p}_thresholds"))
                 .cast("array<struct<percent: int, n_labels: int, threshold: double>>").alias("steps"))
        for name, p in VARIANTS
    ])
    rows = cleaned.select("entry_id", counts.alias("_counts")).select("entry_id", F.inline(variants))
    return rows.select("entry_id", "content_type", F.inline("steps"))
