"""Reports over entries, the taxonomy, run records and classification results.

Each report is one or two aggregations. Where a key can be hot (the aggregator
feed, recurring titles, common labels) the aggregate is partial on the map
side or keyed on (hot key, entry), so no task receives a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.times import utc_day
from feedlens.functions.results import parse_reply
from feedlens.functions.text import clean_html, normalize_status, strip_ws
from feedlens.plans.tagging import chosen_replies


def _newest_last() -> Column:
    # Null created_at counts as latest, ties by the smaller entry_id.
    return F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("entry_id"))


def syndicated_articles(entries: DataFrame) -> DataFrame:
    """Content hashes delivered as two or more entries, with their first delivery."""
    agg = entries.groupBy("hash").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("feed_id").alias("n_feeds"),
        F.min_by(F.struct("entry_id", "created_at"), _newest_last()).alias("first"),
    )
    return agg.filter(F.col("n_entries") >= 2).select(
        "hash", "n_entries", "n_feeds",
        F.col("first.entry_id").alias("first_entry_id"), F.col("first.created_at").alias("first_seen"),
    )


def feed_activity(feed_sources: DataFrame, exports: DataFrame) -> DataFrame:
    """Per followed feed: entries, revisions, repeated exports, empty bodies, time range.

    One shuffle on entry_id collapses each entry's exports (keeping its latest
    version, its export count and version count), then one on feed_id sums
    them; the aggregator feed reaches the second shuffle already reduced.
    """
    # Only whether a body is empty is shuffled, not the body.
    flagged = exports.withColumn("empty", clean_html(F.col("content")) == F.lit(""))
    per_entry = flagged.groupBy("entry_id").agg(
        F.max_by(F.struct("feed_id", "empty", "created_at"), "changed_at").alias("v"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("changed_at").alias("n_versions"),
    )
    per_entry = per_entry.select(
        "entry_id", "n_rows", "n_versions", F.col("v.feed_id").alias("feed_id"),
        F.col("v.created_at").alias("created_at"),
        F.col("v.empty").alias("empty"),
    )
    per_feed = per_entry.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("n_versions") > 1).alias("n_revised"),
        (F.sum("n_rows") - F.sum("n_versions")).alias("n_repeated_exports"),
        F.count_if("empty").alias("n_empty_content"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    out = feed_sources.select("feed_id", "category").join(per_feed, "feed_id", "left")
    return out.select(
        "feed_id", "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_entries", "n_revised", "n_repeated_exports", "n_empty_content")],
        "first_created_at", "last_created_at",
    )


def repeated_titles(entries: DataFrame) -> DataFrame:
    """Cleaned titles shared by two or more entries, and the oldest entry of each."""
    keyed = entries.select(
        clean_html(F.col("title")).alias("title"),
        F.coalesce(F.col("title"), F.lit("")).alias("raw"), "entry_id", "created_at",
    )
    agg = keyed.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("raw").alias("n_raw_variants"),
        F.min_by("entry_id", F.struct(F.col("created_at").isNull(), "created_at", "entry_id")).alias(
            "oldest_entry_id"
        ),
    )
    return agg.filter(F.col("n_entries") >= 2)


def label_conflicts(labelled_topics: DataFrame) -> DataFrame:
    """Labels carried by several taxonomy rows, with their topics and case variants."""
    per_label = labelled_topics.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_topics"),
        F.count_distinct("topic").alias("n_distinct_topics"),
        F.array_sort(F.collect_list("topic_id")).alias("topic_ids"),
    )
    case = labelled_topics.groupBy(F.lower("label").alias("folded")).agg(
        F.count_distinct("label").alias("n_case_variants")
    )
    conflicts = per_label.filter(F.col("n_topics") >= 2)
    return conflicts.join(case, F.lower(conflicts["label"]) == case["folded"], "left").select(
        "label", "n_topics", "n_distinct_topics", "topic_ids", "n_case_variants"
    )


def last_attempts(job_runs: DataFrame) -> DataFrame:
    """Per run: its last attempt's fields and the number of attempts."""
    agg = job_runs.groupBy("run_id").agg(
        F.max_by(F.struct("job_name", "model_name", "run_date", "started_at", "ended_at", "status"),
                 "attempt").alias("a"),
        F.count_distinct("attempt").alias("attempts"),
    )
    return agg.select("run_id", "a.*", F.col("attempts").cast("int").alias("attempts"))


def failed_runs(job_runs: DataFrame) -> DataFrame:
    """Runs whose last attempt did not succeed: the work a restart must redo."""
    last = last_attempts(job_runs).withColumn("last_status", normalize_status("status"))
    not_done = F.col("last_status").isNull() | (F.col("last_status") != F.lit("succeeded"))
    return last.filter(not_done).select(
        "run_id", "job_name", "model_name", "attempts", "last_status",
        F.col("started_at").alias("last_started_at"),
    )


def lineage_gaps(
    scored_staging: DataFrame, general_staging: DataFrame, exports: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Staged rows whose run has no run record, or whose entry was never exported."""
    staged = scored_staging.select(F.lit("scored_staging").alias("table_name"), "run_id", "entry_id").unionByName(
        general_staging.select(F.lit("general_staging").alias("table_name"), "run_id", "entry_id")
    ).distinct()
    runs = job_runs.select("run_id", F.lit(True).alias("known_run")).distinct()
    known = exports.select("entry_id").distinct().withColumn("known_entry", F.lit(True))
    joined = staged.join(runs, "run_id", "left").join(known, "entry_id", "left")
    reason = F.when(F.col("known_run").isNull(), "unknown_run").when(
        F.col("known_entry").isNull(), "unknown_entry"
    )
    return joined.select("table_name", "run_id", "entry_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def approx_distinct_titles(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed, a HyperLogLog++ estimate of its distinct cleaned titles."""
    return cleaned.groupBy("feed_id").agg(
        F.approx_count_distinct("title_text", rsd).cast("bigint").alias("approx_titles")
    )


# --- reports over classification results -----------------------------------


def entry_labels(matched: DataFrame) -> DataFrame:
    """``(entry_id, label)`` for every label any of an entry's three variants selected."""
    labels = F.array_distinct(
        F.flatten(F.array(*[F.transform(f"{p}_matches", lambda m: m["label"]) for p in ("t", "c", "tc")]))
    )
    return matched.select("entry_id", "feed_id", "created_at", F.explode(labels).alias("label"))


def topic_trends(matched: DataFrame) -> DataFrame:
    """Per UTC day of creation and label: entries the label was attached to."""
    rows = entry_labels(matched).filter(F.col("created_at").isNotNull())
    return rows.groupBy(utc_day("created_at").alias("day"), "label").agg(
        F.count(F.lit(1)).alias("n_entries")
    )


def feed_profile(matched: DataFrame, top: int = 5) -> DataFrame:
    """Each feed's ``top`` most frequent labels (ties by label)."""
    counts = entry_labels(matched).groupBy("feed_id", "label").agg(F.count(F.lit(1)).alias("n_entries"))
    w = Window.partitionBy("feed_id").orderBy(F.col("n_entries").desc(), F.col("label"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("feed_id", "rank", "label", "n_entries")


def title_matches(matched: DataFrame) -> DataFrame:
    """``(entry_id, label, score)`` of every label selected for an entry's title."""
    return matched.select("entry_id", F.explode("t_matches").alias("m")).select(
        "entry_id", F.col("m.label").alias("label"), F.col("m.score").alias("score")
    )


def label_scores(matched: DataFrame) -> DataFrame:
    """Per label selected for some title: entries, and mean, least and greatest score."""
    return title_matches(matched).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_entries"), F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
    )


def score_quantiles(matched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per label selected for some title: exact count and approximate median and p90."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    agg = title_matches(matched).groupBy("label").agg(F.count(F.lit(1)).alias("n_entries"), q.alias("q"))
    return agg.select("label", "n_entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def unmatched_titles(matched: DataFrame) -> DataFrame:
    """Entries whose title selects no label: no token at all, or equal scores throughout."""
    return matched.filter(F.size("t_matches") == 0).select(
        "entry_id", F.when(F.col("t_n_scored") == 0, "no_tokens").otherwise("no_spread").alias("reason")
    )


def _folded(values: Column) -> Column:
    return F.array_distinct(F.transform(values, lambda v: F.lower(strip_ws(v))))


def taxonomy_vs_generated(matched: DataFrame, replies: DataFrame) -> DataFrame:
    """Per entry with a reply: overlap of its title labels and its generated topics."""
    generated = chosen_replies(replies).select("entry_id", parse_reply("text").alias("topics"))
    taxonomy = matched.select("entry_id", F.transform("t_matches", lambda m: m["label"]).alias("labels"))
    both = taxonomy.join(generated, "entry_id").select(
        "entry_id", _folded(F.col("labels")).alias("x"), _folded(F.col("topics")).alias("y")
    )
    n_x, n_y = F.size("x"), F.size("y")
    n_c = F.size(F.array_intersect("x", "y"))
    denom = n_x + n_y - n_c
    return both.select(
        "entry_id", n_x.cast("int").alias("n_taxonomy"), n_y.cast("int").alias("n_generated"),
        n_c.cast("int").alias("n_common"), F.when(denom > 0, n_c / denom).alias("jaccard"),
    )


def topic_paths(matched: DataFrame) -> DataFrame:
    """``(level, path, n_entries)``: distinct entries under every level of the topic paths.

    ``matched`` has whole topics in place of labels. A topic ``a:b`` lies under ``a`` and
    ``a:b``; an entry counts once for each path, however many of its topics are there.
    Level 0 counts the entries with any topic, 0 included. Paths are taken apart, and
    repeats removed, inside the entry's row.
    """
    def under(topic: Column) -> Column:
        pieces = F.split(topic, ":", -1)
        return F.transform(
            F.sequence(F.lit(0), F.size(pieces)),
            lambda n: F.struct(n.alias("level"), F.array_join(F.slice(pieces, 1, n), ":").alias("path")),
        )

    topics = F.array_distinct(F.concat(*[F.transform(f"{p}_matches", lambda m: m["label"]) for p in ("t", "c", "tc")]))
    paths = matched.select(F.inline(F.array_distinct(F.flatten(F.transform(topics, under)))))
    counted = paths.groupBy("level", "path").agg(F.count(F.lit(1)).alias("n_entries"))
    root = matched.sparkSession.range(1).select(F.lit(0).alias("level"), F.lit("").alias("path"), F.lit(0).cast("long").alias("n_entries"))
    return counted.unionByName(root).groupBy("level", "path").agg(F.sum("n_entries").alias("n_entries"))


# Reference SQL (DuckDB, input tables as views) for reports that need no
# HTML cleaning or scoring. ``latest`` is each entry's latest exported version.
_LATEST = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC) AS rn
                 FROM feed_entries) WHERE rn = 1)
"""

# Python's str.strip() white space, for normalising status text.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SYNDICATED_ARTICLES_SQL = f"""
WITH {_LATEST}
SELECT hash, count(*) AS n_entries, count(DISTINCT feed_id) AS n_feeds,
       first(entry_id ORDER BY created_at ASC NULLS LAST, entry_id) AS first_entry_id,
       first(created_at ORDER BY created_at ASC NULLS LAST, entry_id) AS first_seen
FROM latest GROUP BY hash HAVING count(*) >= 2
"""

TAXONOMY_LABEL_CONFLICTS_SQL = """
WITH l AS (SELECT topic_id, topic,
                  CASE WHEN contains(topic, ':') THEN split_part(topic, ':', 2) ELSE topic END AS label
           FROM taxonomy_topics),
     c AS (SELECT lower(label) AS folded, count(DISTINCT label) AS n_case_variants FROM l GROUP BY 1)
SELECT label, count(*) AS n_topics, count(DISTINCT topic) AS n_distinct_topics,
       list_sort(list(topic_id)) AS topic_ids, any_value(c.n_case_variants) AS n_case_variants
FROM l JOIN c ON lower(l.label) = c.folded
GROUP BY label HAVING count(*) >= 2
"""

FAILED_RUNS_SQL = f"""
WITH last AS (
  SELECT run_id, arg_max(job_name, attempt) AS job_name, arg_max(model_name, attempt) AS model_name,
         arg_max(status, attempt) AS status, arg_max(started_at, attempt) AS started_at,
         CAST(count(DISTINCT attempt) AS INTEGER) AS attempts
  FROM job_runs GROUP BY run_id)
SELECT run_id, job_name, model_name, attempts,
       lower(regexp_replace(status, '^{_WS}+|{_WS}+$', '', 'g')) AS last_status,
       started_at AS last_started_at
FROM last
WHERE status IS NULL OR lower(regexp_replace(status, '^{_WS}+|{_WS}+$', '', 'g')) <> 'succeeded'
"""

LINEAGE_GAPS_SQL = """
WITH staged AS (
  SELECT DISTINCT 'scored_staging' AS table_name, run_id, entry_id FROM scored_staging
  UNION SELECT DISTINCT 'general_staging', run_id, entry_id FROM general_staging)
SELECT table_name, run_id, entry_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM job_runs) THEN 'unknown_run' ELSE 'unknown_entry' END AS reason
FROM staged
WHERE run_id NOT IN (SELECT run_id FROM job_runs) OR entry_id NOT IN (SELECT entry_id FROM feed_entries)
"""

FEED_ACTIVITY_COUNTS_SQL = f"""
WITH per_entry AS (
  SELECT entry_id, arg_max(feed_id, changed_at) AS feed_id, count(*) AS n_rows,
         count(DISTINCT changed_at) AS n_versions, arg_max(created_at, changed_at) AS created_at
  FROM feed_entries GROUP BY entry_id),
per_feed AS (
  SELECT feed_id, count(*) AS n_entries, count(*) FILTER (WHERE n_versions > 1) AS n_revised,
         sum(n_rows) - sum(n_versions) AS n_repeated_exports,
         min(created_at) AS first_created_at, max(created_at) AS last_created_at
  FROM per_entry GROUP BY feed_id)
SELECT s.feed_id, s.category, coalesce(n_entries, 0) AS n_entries, coalesce(n_revised, 0) AS n_revised,
       coalesce(n_repeated_exports, 0) AS n_repeated_exports, first_created_at, last_created_at
FROM feed_sources s LEFT JOIN per_feed USING (feed_id)
"""
