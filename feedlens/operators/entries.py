"""Entry-level operators: cleaning, scored text variants and the newest-N batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.results import topic_label
from feedlens.functions.text import clean_html


def clean_entries(entries: DataFrame) -> DataFrame:
    """Add ``title_text`` and ``content_text``: the HTML title and content as plain text."""
    return entries.withColumn("title_text", clean_html(F.col("title"))).withColumn(
        "content_text", clean_html(F.col("content"))
    )


def variant_texts(title_text: str = "title_text", content_text: str = "content_text") -> dict:
    """Embedded and stored text of each variant, and whether it is scored.

    The combined text is scored as title followed directly by content, but
    stored as ``title + '.' + content``. The title is always scored, even when
    empty; content and combined only when the cleaned content is not ''.
    """
    t, c = F.col(title_text), F.col(content_text)
    has_content = c != F.lit("")
    return {
        "feed_title": (t, t, F.lit(True)),
        "feed_content": (c, c, has_content),
        "feed_title_and_content": (F.concat(t, c), F.concat(t, F.lit("."), c), has_content),
    }


def text_variants(cleaned: DataFrame, keys: tuple[str, ...] = ("entry_id",)) -> DataFrame:
    """Three rows per entry: ``(keys..., content_type, embedded_text, stored_text, scored)``."""
    structs = [
        F.struct(
            F.lit(name).alias("content_type"),
            emb.alias("embedded_text"),
            stored.alias("stored_text"),
            scored.alias("scored"),
        )
        for name, (emb, stored, scored) in variant_texts().items()
    ]
    return cleaned.select(*keys, F.inline(F.array(*structs)))


def newest_entries(entries: DataFrame, n: int, rows_per_partition: int = 1000) -> DataFrame:
    """The ``n`` newest entries with their 1-based ``rank`` (all when fewer exist).

    Order: ``created_at`` descending with nulls first (they count as newest),
    then ``entry_id`` descending. Spark plans the limit as a top-N per
    partition, so at most ``n`` rows per partition reach the final merge and
    the ranking window sees only ``n`` rows. The chosen rows are then
    redistributed: this keeps later per-row work (cleaning, scoring) from being
    moved below the limit by the optimizer, and spreads it over tasks.
    """
    order = [F.col("created_at").desc_nulls_first(), F.col("entry_id").desc()]
    top = entries.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.repartition(max(1, -(-n // rows_per_partition)))


def topic_labels(topics: DataFrame) -> DataFrame:
    """Topics with their display label."""
    return topics.select("topic_id", "topic", topic_label("topic").alias("label"))


# Reference SQL (DuckDB) for topic labels and the newest-30 batch.
TOPIC_LABELS_SQL = """
SELECT topic_id, topic, CASE WHEN contains(topic, ':') THEN split_part(topic, ':', 2) ELSE topic END AS label
FROM taxonomy_topics
"""

NEWEST_30_SQL = """
WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC) AS rn
                 FROM feed_entries) WHERE rn = 1)
SELECT entry_id, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, entry_id DESC) AS INTEGER) AS rank
FROM e ORDER BY created_at DESC NULLS FIRST, entry_id DESC LIMIT 30
"""
