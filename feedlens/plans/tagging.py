"""The open-vocabulary tagger: prompts, model replies and generated topics.

A language model is asked for each title's related topics. Requests are paid
and slow, so the tagger works from recorded replies wherever it can: choosing
the reply of an entry, parsing it and keeping one row per title are all
grouping jobs over the reply log. Only ``complete_prompts`` and the jobs built on it
call a model, through a caller-supplied client and a log of its answers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import utc_day
from feedlens.functions.results import flatten_reply, parse_reply
from feedlens.functions.text import clean_html
from feedlens.operators.entries import newest_entries
from feedlens.plans.requests import AnswerLog, CompletionClient

# The fixed instruction the prompt starts with, followed directly by the title.
INSTRUCTION = (
    "Please provide a list of related topics for the following content in descending order "
    "of relevance. No need for newlines. Separate the topics with commas."
)
GENERATOR_MODEL = "OpenAI"


def usable_replies(replies: DataFrame) -> DataFrame:
    """Replies with text, each reply_id once (logged twice means a copy)."""
    return replies.filter(F.col("text").isNotNull()).dropDuplicates(["reply_id"])


def chosen_replies(replies: DataFrame) -> DataFrame:
    """Each entry's current reply: non-null text, greatest attempt, requested_at, reply_id."""
    order = F.struct("attempt", "requested_at", "reply_id")
    best = replies.filter(F.col("text").isNotNull()).groupBy("entry_id").agg(
        F.max_by(F.struct("reply_id", "text"), order).alias("r")
    )
    return best.select("entry_id", "r.reply_id", "r.text")


def parse_replies(replies: DataFrame) -> DataFrame:
    """``(reply_id, entry_id, topics)`` for every usable reply."""
    return usable_replies(replies).select("reply_id", "entry_id", parse_reply("text").alias("topics"))


def flatten_replies(replies: DataFrame) -> DataFrame:
    """``(reply_id, entry_id, flat_text)`` for every usable reply."""
    return usable_replies(replies).select("reply_id", "entry_id", flatten_reply("text").alias("flat_text"))


def build_prompts(entries: DataFrame) -> DataFrame:
    """``(entry_id, prompt)``: the instruction followed directly by the cleaned title."""
    return entries.select("entry_id", F.concat(F.lit(INSTRUCTION), clean_html(F.col("title"))).alias("prompt"))


def _oldest_first() -> Column:
    # Null created_at counts as newest, ties by the smaller entry_id.
    return F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("entry_id"))


def title_winners(entries: DataFrame, title: Column, *batch: Column) -> DataFrame:
    """The oldest entry of each title (within each batch when ``batch`` is given).

    ``min_by`` is a partial aggregate, so a title shared by a large share of the
    entries is merged on the map side before the shuffle on the title.
    """
    keyed = entries.select(*batch, title.alias("feed_title"), "entry_id", "created_at")
    keys = [c for c in keyed.columns if c not in ("entry_id", "created_at")]
    return keyed.groupBy(*keys).agg(F.min_by("entry_id", _oldest_first()).alias("entry_id"))


def tag_from_replies(
    entries: DataFrame, replies: DataFrame, run_date: dt.date | None = None
) -> DataFrame:
    """One generated-topics row per distinct raw title; the oldest entry's reply wins.

    Titles are keyed exactly as written (null as ''). A title whose winning
    entry has no usable reply gives no row.
    """
    winners = title_winners(entries, F.coalesce(F.col("title"), F.lit("")))
    chosen = chosen_replies(replies)
    date_col = F.lit(run_date) if run_date is not None else F.current_date()
    return winners.join(chosen, "entry_id").select(
        "feed_title", "entry_id", F.lit(GENERATOR_MODEL).alias("model_name"),
        parse_reply("text").alias("related_topic_with_title"),
        date_col.cast("date").alias("created_at"),
    )


def tag_flat_text(
    entries: DataFrame, replies: DataFrame, run_date: dt.date | None = None
) -> DataFrame:
    """As ``tag_from_replies``, keyed by cleaned title and storing the flat reply text."""
    winners = title_winners(entries, clean_html(F.col("title")))
    chosen = chosen_replies(replies)
    date_col = F.lit(run_date) if run_date is not None else F.current_date()
    return winners.join(chosen, "entry_id").select(
        "feed_title", "entry_id", F.lit(GENERATOR_MODEL).alias("model_name"),
        flatten_reply("text").alias("related_topic_with_title"),
        date_col.cast("date").alias("created_at"),
    )


def title_topic_map(entries: DataFrame, replies: DataFrame) -> DataFrame:
    """Per UTC day of ``created_at``: one map of cleaned title to flat-text topics."""
    day = utc_day("created_at").alias("batch_date")
    winners = title_winners(entries, clean_html(F.col("title")), day)
    rows = winners.join(chosen_replies(replies), "entry_id").select(
        "batch_date", "feed_title", flatten_reply("text").alias("flat")
    )
    return rows.groupBy("batch_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("feed_title", "flat")))).alias("title_topics"),
        F.count(F.lit(1)).cast("int").alias("n_titles"),
    )


def topic_counts(replies: DataFrame) -> DataFrame:
    """Per generated topic: entries whose chosen reply lists it, and total mentions."""
    per_entry = chosen_replies(replies).select(
        "entry_id", F.explode(parse_reply("text")).alias("topic")
    )
    pairs = per_entry.groupBy("topic", "entry_id").agg(F.count(F.lit(1)).alias("k"))
    return pairs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("k").alias("n_mentions")
    )


def pending_requests(entries: DataFrame, replies: DataFrame) -> DataFrame:
    """Entries without any reply text: never requested, or only failed attempts."""
    stats = replies.groupBy("entry_id").agg(
        F.count_distinct("reply_id").alias("attempts"),
        F.max(F.col("text").isNotNull()).alias("answered"),
    )
    joined = entries.select("entry_id").join(stats, "entry_id", "left")
    return joined.filter(~F.coalesce(F.col("answered"), F.lit(False))).select(
        "entry_id",
        F.when(F.col("attempts").isNull(), "never_requested").otherwise("failed").alias("reason"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
    )


def complete_prompts(
    prompts: DataFrame, client: CompletionClient, log: AnswerLog, concurrency: int | None = None
) -> DataFrame:
    """``prompts`` with the model's answer to each as ``text``.

    Equal prompts cost one request, and those that ``log`` has an answer to cost none.
    """
    log.ask(prompts, client, concurrency)
    return prompts.join(log.answers(), "prompt").select(*prompts.columns, "text")


def _title_prompts(winners: DataFrame) -> DataFrame:
    return winners.select("entry_id", "feed_title", F.concat(F.lit(INSTRUCTION), clean_html(F.col("feed_title"))).alias("prompt"))


def as_staged(tagged: DataFrame, run_date: dt.date | None) -> DataFrame:
    """Rows ``(feed_title, entry_id, topics)`` in the form of general staging."""
    date_col = F.lit(run_date) if run_date is not None else F.current_date()
    return tagged.select(
        "feed_title", "entry_id", F.lit(GENERATOR_MODEL).alias("model_name"),
        F.col("topics").alias("related_topic_with_title"), date_col.cast("date").alias("created_at"),
    )


def generate_topics(
    entries: DataFrame,
    client: CompletionClient,
    log: AnswerLog,
    n: int | None = 50,
    run_date: dt.date | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Ask the model about the newest titles and keep one row per raw title.

    Titles are deduplicated before any request (the oldest entry of a title
    wins), so each distinct title costs one request.
    """
    batch = newest_entries(entries, n) if n is not None else entries
    winners = title_winners(batch, F.coalesce(F.col("title"), F.lit("")))
    answered = complete_prompts(_title_prompts(winners), client, log, concurrency)
    return as_staged(answered.withColumn("topics", parse_reply("text")), run_date)


def resume_tagging(
    entries: DataFrame, replies: DataFrame, client: CompletionClient, log: AnswerLog, concurrency: int | None = None
) -> DataFrame:
    """``(feed_title, entry_id, source, topics)``: one row per raw title, whose oldest entry's reply wins.

    ``source`` is 'logged' where ``replies`` holds a usable reply of that entry, and
    'requested' where the model is asked. Titles with a logged reply are never sent,
    even if it lists no topic.
    """
    winners = title_winners(entries, F.coalesce(F.col("title"), F.lit("")))
    chosen = chosen_replies(replies).select("entry_id", "text")
    logged = winners.join(chosen, "entry_id").withColumn("source", F.lit("logged"))
    unanswered = winners.join(chosen, "entry_id", "left_anti")
    requested = complete_prompts(_title_prompts(unanswered), client, log, concurrency).withColumn("source", F.lit("requested"))
    columns = ["feed_title", "entry_id", "source", parse_reply("text").alias("topics")]
    return logged.select(*columns).unionByName(requested.select(*columns))


# Reference SQL (DuckDB, input tables as views) for reply handling.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_PARSE = (
    "list_filter(list_transform(string_split(text, ','), "
    f"lambda p: regexp_replace(trim(p, ':'), '^{_WS}+|{_WS}+$', '', 'g')), lambda p: p <> '')"
)

PARSE_REPLIES_SQL = f"""
SELECT reply_id, any_value(entry_id) AS entry_id, any_value({_PARSE}) AS topics
FROM model_replies WHERE text IS NOT NULL GROUP BY reply_id
"""

FLATTEN_REPLIES_SQL = """
SELECT reply_id, any_value(entry_id) AS entry_id, any_value(replace(text, chr(10), '') || ',') AS flat_text
FROM model_replies WHERE text IS NOT NULL GROUP BY reply_id
"""

_CHOSEN = """
chosen AS (
  SELECT entry_id, arg_max(text, (attempt, requested_at, reply_id)) AS text,
         arg_max(reply_id, (attempt, requested_at, reply_id)) AS reply_id
  FROM model_replies WHERE text IS NOT NULL GROUP BY entry_id)
"""

GENERATED_TOPIC_COUNTS_SQL = f"""
WITH {_CHOSEN},
topics AS (SELECT entry_id, unnest({_PARSE}) AS topic FROM chosen)
SELECT topic, count(DISTINCT entry_id) AS n_entries, count(*) AS n_mentions FROM topics GROUP BY topic
"""

PENDING_REQUESTS_SQL = """
WITH e AS (SELECT DISTINCT entry_id FROM feed_entries),
r AS (SELECT entry_id, count(DISTINCT reply_id) AS attempts, bool_or(text IS NOT NULL) AS answered
      FROM model_replies GROUP BY entry_id)
SELECT e.entry_id, CASE WHEN r.attempts IS NULL THEN 'never_requested' ELSE 'failed' END AS reason,
       CAST(coalesce(r.attempts, 0) AS INTEGER) AS attempts
FROM e LEFT JOIN r USING (entry_id) WHERE NOT coalesce(r.answered, false)
"""

TAG_FROM_REPLIES_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC) AS rn
                 FROM feed_entries) WHERE rn = 1),
winners AS (
  SELECT coalesce(title, '') AS feed_title,
         first(entry_id ORDER BY created_at ASC NULLS LAST, entry_id) AS entry_id
  FROM latest GROUP BY coalesce(title, '')),
{_CHOSEN}
SELECT w.feed_title, w.entry_id, 'OpenAI' AS model_name, {_PARSE} AS related_topic_with_title,
       current_date AS created_at
FROM winners w JOIN chosen c USING (entry_id)
"""

CURRENT_REPLIES_SQL = f"""
WITH {_CHOSEN}
SELECT entry_id, reply_id, {_PARSE} AS topics FROM chosen
"""
