"""Keeping the taxonomy in step with the topics that the language model generates.

``topic_rules`` learns which taxonomy labels go with which generated topics.
``adopted_topics`` and ``renewed_taxonomy`` take recurring generated topics into the
taxonomy and drop retired ones, and ``changed_results`` brings results up to date
without scoring every text against every topic again.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens import runtime
from feedlens.functions.results import parse_reply, topic_label
from feedlens.functions.text import strip_ws
from feedlens.operators.encoders import Encoder
from feedlens.operators.similarity import variant_bands
from feedlens.plans import classify as cls
from feedlens.plans.tagging import chosen_replies

#: Topics of frequent sets, over all sets, that are sent to every worker.
MAX_SENT_PIECES = 1_000_000

# --- rules from generated topics to labels ------------------------------------


def tagged_entries(matched: DataFrame, replies: DataFrame) -> DataFrame:
    """``(entry_id, topics, labels)``: each entry with a usable reply, its generated topics and its taxonomy labels, once each."""
    labels = F.concat(*[F.transform(f"{p}_matches", lambda m: m["label"]) for _, p in cls.VARIANTS])
    topics = chosen_replies(replies).select("entry_id", F.array_distinct(parse_reply("text")).alias("topics"))
    labelled = matched.select("entry_id", F.array_distinct(labels).alias("labels"))
    return labelled.join(topics.hint("merge"), "entry_id").select("entry_id", "topics", "labels")


def topic_rules(
    tagged: DataFrame, percent_of_entries: float = 5, least_entries: int = 5, percent_of_set: float = 10
) -> DataFrame:
    """Which labels go with which sets of generated topics: ``(topics, label, n_set, n_both, confidence, lift)``.

    A set counts if ``percent_of_entries`` of the entries, and ``least_entries``, list it
    whole. Spark's FP-growth finds all such sets. The entries of a set are then found by
    counting how many of its topics each has, and a label is told if ``percent_of_set``
    of them carry it. ``tagged`` is read several times, so it should be a stored table.

    The topics and labels of the entries are joined where they lie, by merging. They take
    little room in files and much in memory, so Spark would take them for small tables
    and gather them in the driver.
    """
    n = tagged.count()
    least = max(least_entries, 1)
    while 100 * least < percent_of_entries * n:
        least = max(least + 1, int(percent_of_entries * n / 100))
    if n < least:
        empty = "topics array<string>, label string, n_set long, n_both long, confidence double, lift double"
        return tagged.sparkSession.createDataFrame([], empty)
    found = FPGrowth(itemsCol="topics", minSupport=(least - 0.5) / n).fit(tagged.select("topics")).freqItemsets
    runtime.work_dir(tagged.sparkSession)
    sets = found.select(F.array_sort("items").alias("topics"), F.col("freq").alias("n_set")).checkpoint()
    pieces = sets.select(F.col("topics").alias("set"), F.explode("topics").alias("topic"))
    # The number of sets depends on the least share of entries, not on how many entries there are.
    pieces = F.broadcast(pieces) if pieces.count() <= MAX_SENT_PIECES else pieces.hint("merge")
    held = tagged.select("entry_id", F.explode("topics").alias("topic")).join(pieces, "topic").groupBy("entry_id", "set").count()
    whole = held.where(F.col("count") == F.size("set")).select("entry_id", "set")
    labels = tagged.select("entry_id", F.explode("labels").alias("label"))
    both = whole.join(labels.hint("merge"), "entry_id").groupBy(F.col("set").alias("topics"), "label").agg(F.count("*").alias("n_both"))
    shares = labels.groupBy("label").agg((F.count("*") / n).alias("share"))
    rules = both.join(sets, "topics").where(100 * F.col("n_both") >= percent_of_set * F.col("n_set")).join(shares, "label")
    confidence = F.col("n_both") / F.col("n_set")
    return rules.select("topics", "label", "n_set", "n_both", confidence.alias("confidence"), (confidence / F.col("share")).alias("lift"))


# --- changes of the taxonomy ---------------------------------------------------


def folded(text: Column | str) -> Column:
    """``text`` in lower case, without white space and dots at both ends."""
    c = F.lower(F.col(text) if isinstance(text, str) else text)
    ends = r"[\p{IsWhite_Space}\x{1C}-\x{1F}.]"
    return F.regexp_replace(strip_ws(c), f"^{ends}+|{ends}+$", "")


def adopted_topics(replies: DataFrame, topics: DataFrame, percent: float = 1) -> DataFrame:
    """``(topic)``: the generated topics, folded, that ``percent`` of the tagged entries list and no label of ``topics`` equals.

    Topics that are empty or hold a ':' are left out. At most ``100 / percent`` times an
    entry's number of topics are adopted, whatever the number of entries.
    """
    chosen = chosen_replies(replies)
    n = chosen.count()
    listed = chosen.select(F.explode(F.array_distinct(F.transform(parse_reply("text"), folded))).alias("topic"))
    counts = listed.where((F.col("topic") != "") & ~F.col("topic").contains(":")).groupBy("topic").count()
    known = topics.select(folded(topic_label("topic")).alias("topic")).distinct()
    return counts.where(100 * F.col("count") >= percent * n).join(known, "topic", "left_anti").select("topic")


def renewed_taxonomy(topics: DataFrame, adopted: DataFrame) -> DataFrame:
    """``topics`` without retired ones, and the ``adopted`` ones behind them in order, with new ids."""
    last = topics.agg(F.coalesce(F.max("topic_id"), F.lit(0))).first()[0]
    new = adopted.select(
        (F.row_number().over(Window.orderBy("topic")) + F.lit(last)).cast("long").alias("topic_id"), "topic", F.lit("active").alias("status")
    )
    return topics.where(~F.col("status").eqNullSafe("retired")).select("topic_id", "topic", "status").unionByName(new)


def scored_entries(cleaned: DataFrame, topics: DataFrame, encoder: Encoder, percent: float) -> DataFrame:
    """``(entry_id, title_text, content_text, results)``: the current results with each text's range of scores."""
    bands = variant_bands(cls.taxonomy_matrix(topics, encoder), encoder, F.col("title_text"), F.col("content_text"), percent)
    return cleaned.select("entry_id", "title_text", "content_text", bands.alias("results"))


def _settled(p: str) -> Column:
    """Whether dropped and adopted topics leave the results of variant ``p`` as they are.

    They do if none of them lies in the band and the least and greatest score stay. Scores
    close to a limit count as across it, so rounding hides no change.
    """
    near = 1e-9
    old, dropped, adopted = ({f: F.col(f"{c}.{p}_{f}") for f in ("n_scored", "min_score", "max_score", "threshold", "n_least")}
                             for c in ("results", "dropped", "adopted"))
    still_least = (dropped["min_score"] > old["min_score"] + near) | (dropped["n_least"] < old["n_least"])
    without = F.coalesce(dropped["n_scored"], F.lit(0)) == 0
    with_none = F.coalesce(adopted["n_scored"], F.lit(0)) == 0
    return F.coalesce(
        (without | ((dropped["max_score"] < old["threshold"] - near) & still_least))
        & (with_none | ((adopted["max_score"] < old["threshold"] - near) & (adopted["min_score"] >= old["min_score"]))),
        F.lit(False),
    )


def changed_results(scored: DataFrame, before: DataFrame, after: DataFrame, encoder: Encoder, percent: float) -> DataFrame:
    """Matches under taxonomy ``after``, as of ``match_variants``, of the entries whose results it changes.

    ``scored`` holds the results under ``before`` (see ``scored_entries``). Every text is
    scored against the topics that differ; only where these can matter is it scored
    against the whole taxonomy. The column ``changes`` lists the variants with other
    labels or scores: ``array<struct<content_type, related_topics, scores>>``.
    """
    texts = F.col("title_text"), F.col("content_text")
    checks = []
    for name, one, other in (("dropped", before, after), ("adopted", after, before)):
        topics = one.join(other.select("topic_id"), "topic_id", "left_anti")
        if not topics.isEmpty():
            checks.append(variant_bands(cls.taxonomy_matrix(topics, encoder), encoder, *texts, 0).alias(name))
        else:
            checks.append(F.lit(None).cast(scored.schema["results"].dataType).alias(name))
    checked = scored.select("*", *checks)
    open_ = checked.where(~(_settled("t") & ((F.col("content_text") == "") | (_settled("c") & _settled("tc")))))
    # Scored in a step of its own, so that only the entries that are still open are.
    matched = cls.match_variants(open_.drop("dropped", "adopted"), cls.taxonomy_matrix(after, encoder), encoder, percent)
    variants = []
    for content_type, p in cls.VARIANTS:
        labels, scores = F.col(f"{p}_matches.label"), F.col(f"{p}_matches.score")
        old_labels = F.coalesce(F.col(f"results.{p}_labels"), F.array().cast("array<string>"))
        old_scores = F.coalesce(F.col(f"results.{p}_scores"), F.array().cast("array<double>"))
        moved = F.exists(F.zip_with(scores, old_scores, lambda a, b: F.abs(a - b) > 1e-9), lambda x: x)
        variants.append(F.when(F.col(f"{p}_scored") & ((labels != old_labels) | moved), F.struct(
            F.lit(content_type).alias("content_type"), labels.alias("related_topics"), scores.alias("scores"))))
    return matched.withColumn("changes", F.filter(F.array(*variants), lambda v: v.isNotNull())).where(F.size("changes") > 0)
