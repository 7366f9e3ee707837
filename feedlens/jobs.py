"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads whole tables from ``base_dir`` (``<base_dir>/<table>.parquet``)
and returns a DataFrame. Jobs whose purpose is to write (staging appends, the
vault, side tables, snapshots) write to a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import runtime
from feedlens.functions.results import labels_to_flat_text, scores_to_flat_text
from feedlens.functions.text import clean_html
from feedlens.operators import purge
from feedlens.operators import staging as stg
from feedlens.operators.encoders import (
    HUB_DEFAULT,
    INSTRUCTED,
    MINILM,
    RETRIEVAL_INSTRUCTION,
    HashedBagOfWords,
    SeededRandom,
    TokenVectors,
    embedding,
    token_vectors,
)
from feedlens.operators.entries import clean_entries, newest_entries, text_variants, topic_labels
from feedlens.operators.similarity import TopicMatrix, pair_scores, topic_matrix, vector_bands
from feedlens.operators.vault import (
    Vault,
    apply_algorithm_changes,
    assign_keys,
    check_constraints,
    general_topics_view,
    job_records,
    load_keyed,
    names_at_run,
    record_jobs,
    scored_topics_view,
    unseen_models,
)
from feedlens.plans import classify as cls
from feedlens.plans import graph, learn, reports, tagging, taxonomy
from feedlens.plans.requests import AnswerLog, CompletionClient
from feedlens.streaming import jobs as streams
from feedlens.sources import sinks
from feedlens.sources.schemas import RESULT_COLUMNS, VARIANT_COLUMNS, VAULT_TABLES
from feedlens.sources.tables import (
    content_partitions,
    latest_versions,
    read_entries,
    read_input,
    read_topics,
    table_path,
)

HASHED = HashedBagOfWords()
PERCENT = 10
# In the embeddings table, vectors with an id below this are the topics.
EMBEDDED_TOPIC_IDS_BELOW = 40


# --- reading and cleaning ---------------------------------------------------


def read_entries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed entries at their latest exported version, one row per entry."""
    return read_entries(spark, base_dir)


def read_topics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole taxonomy; fails clearly when it is empty."""
    return read_topics(spark, base_dir)


def html_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entry's title and content as plain text."""
    e = clean_entries(read_entries(spark, base_dir, ("entry_id", "title", "content")))
    return e.select("entry_id", "title_text", "content_text")


def text_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three texts scored per entry and whether each is scored."""
    return text_variants(clean_entries(read_entries(spark, base_dir, ("entry_id", "title", "content"))))


def topic_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's display label."""
    return topic_labels(read_topics(spark, base_dir))


def latest_entries(spark: SparkSession, base_dir: str, n: int = 30) -> DataFrame:
    """The newest ``n`` entries, the batch one classifier call handles."""
    e = read_entries(spark, base_dir, ("entry_id", "created_at"))
    return newest_entries(e, n).select("entry_id", "created_at", "rank")


# --- encoders ---------------------------------------------------------------


def _ready_entries(spark: SparkSession, base_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Cleaned entries for an encoder.

    They are dealt out anew after cleaning. In one stage, every task would keep a Python worker for
    cleaning beside the one that encodes, and in turn both would hold the encoder and the topics.
    """
    cleaned = clean_entries(read_entries(spark, base_dir, columns))
    return cleaned.repartition(content_partitions(read_input(spark, base_dir, "feed_entries", ("entry_id",))))


def _embedded_inputs(spark: SparkSession, base_dir: str, encoder, extra=()) -> DataFrame:
    topics = read_topics(spark, base_dir).select(
        F.lit("topic").alias("kind"), F.col("topic_id").alias("id"),
        F.lit(None).cast("string").alias("content_type"), F.col("topic").alias("text"),
    )
    variants = text_variants(_ready_entries(spark, base_dir, ("entry_id", "title", "content"))).select(
        F.lit("entry").alias("kind"), F.col("entry_id").alias("id"), "content_type",
        F.col("embedded_text").alias("text"),
    )
    both = topics.unionByName(variants)
    return both.select("kind", "id", "content_type", embedding("text", encoder).alias("vector"), *extra)


def embed_texts_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed bag-of-words vectors of every topic and every entry variant."""
    return _embedded_inputs(spark, base_dir, HASHED)


def embed_baseline(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Seeded 1352-dimension random vectors of every topic and entry variant."""
    enc = SeededRandom(seed=seed)
    return _embedded_inputs(spark, base_dir, enc, (F.lit(enc.dims).alias("dims"),))


def _trained(spark: SparkSession, base_dir: str, name: str, instruction: str = "") -> TokenVectors:
    """The encoder ``name`` with the token vectors of the table ``encoder_weights``."""
    return token_vectors(read_input(spark, base_dir, "encoder_weights"), name, instruction)


def embed_entries_minilm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of every topic and entry variant under the small sentence encoder."""
    return _embedded_inputs(spark, base_dir, _trained(spark, base_dir, MINILM.name))


def embed_instructed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of every topic and entry variant, each text read after one retrieval instruction."""
    return _embedded_inputs(spark, base_dir, _trained(spark, base_dir, INSTRUCTED.name, RETRIEVAL_INSTRUCTION))


# --- scoring embedded vectors -----------------------------------------------


def _embedded(spark: SparkSession, base_dir: str) -> tuple[DataFrame, TopicMatrix]:
    """The texts of the embeddings table, and its topics."""
    vectors = read_input(spark, base_dir, "embeddings")
    is_topic = F.col("vec_id") < EMBEDDED_TOPIC_IDS_BELOW
    return vectors.filter(~is_topic), topic_matrix(spark, vectors.filter(is_topic), "vec_id", "label", "embedding")


def topic_similarity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine score of every (text, topic) pair of the embeddings table."""
    texts, matrix = _embedded(spark, base_dir)
    return pair_scores(texts, matrix, "vec_id", "embedding", PERCENT).select("text_id", "topic_id", "label", "score")


def text_score_bands(spark: SparkSession, base_dir: str, percent: float = PERCENT) -> DataFrame:
    """Each text's score count, range and selection threshold."""
    texts, matrix = _embedded(spark, base_dir)
    bands = texts.select(F.col("vec_id").alias("text_id"), vector_bands(matrix, "embedding", percent).alias("b"))
    return bands.select("text_id", "b.n_scored", "b.min_score", "b.max_score", "b.threshold")


def rank_topic_scores(spark: SparkSession, base_dir: str, percent: float = PERCENT) -> DataFrame:
    """Every scored topic of each text, ranked, with its in-band flag."""
    texts, matrix = _embedded(spark, base_dir)
    return pair_scores(texts, matrix, "vec_id", "embedding", percent).filter(F.col("score").isNotNull())


def match_embedded_topics(spark: SparkSession, base_dir: str, percent: float = PERCENT) -> DataFrame:
    """Each embedded text's in-band labels, best first."""
    texts, matrix = _embedded(spark, base_dir)
    bands = texts.select("vec_id", vector_bands(matrix, "embedding", percent).alias("b"))
    return bands.select("vec_id", F.posexplode(matrix.matches("b")).alias("pos", "m")).select(
        "vec_id", F.col("m.label").alias("label"), F.col("m.score").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


# --- the taxonomy classifier ------------------------------------------------

_CLASSIFY_COLUMNS = ("entry_id", "feed_id", "title", "content", "created_at")


def _matched(spark: SparkSession, base_dir: str, encoder=HASHED, n: int | None = None) -> DataFrame:
    """Cleaned entries with their per-variant matches."""
    if n is None:
        cleaned = _ready_entries(spark, base_dir, _CLASSIFY_COLUMNS)
    else:
        # Chosen from narrow columns first, so only the chosen entries' texts leave the scan.
        newest = newest_entries(read_entries(spark, base_dir, ("entry_id", "created_at")), n).select("entry_id")
        exports = read_input(spark, base_dir, "feed_entries", (*_CLASSIFY_COLUMNS, "changed_at"))
        cleaned = clean_entries(latest_versions(exports.join(F.broadcast(newest), "entry_id", "left_semi"), _CLASSIFY_COLUMNS))
    matrix = cls.taxonomy_matrix(read_topics(spark, base_dir, check=False), encoder)
    return cls.match_variants(cleaned, matrix, encoder, PERCENT)


def _matched_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``_matched``, but only titles are read and scored."""
    entries = read_entries(spark, base_dir, ("entry_id", "title")).withColumn("title_text", clean_html(F.col("title")))
    entries = entries.withColumn("content_text", F.lit(""))
    matrix = cls.taxonomy_matrix(read_topics(spark, base_dir, check=False), HASHED)
    return cls.match_variants(entries, matrix, HASHED, PERCENT)


def _classified(spark: SparkSession, base_dir: str, encoder=HASHED, n: int | None = None) -> DataFrame:
    matched = _matched(spark, base_dir, encoder, n)
    return cls.wide_results(matched, encoder.name, runtime.run_date())


def classify_entries_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every entry and append one wide row per entry to scored staging."""
    out = _classified(spark, base_dir)
    return sinks.append_scored(out, runtime.run_folder(spark, "scored_staging"))


def classify_latest_entries(spark: SparkSession, base_dir: str, n: int = 30, model_name: str = HASHED.name) -> DataFrame:
    """Classify the ``n`` newest entries and append them to scored staging.

    ``model_name`` chooses the encoder: the hashed one, or one whose token vectors are in ``encoder_weights``.
    """
    encoder = HASHED if model_name == HASHED.name else _trained(spark, base_dir, model_name)
    out = _classified(spark, base_dir, encoder, n)
    return sinks.append_scored(out, runtime.run_folder(spark, "scored_staging"))


def classify_entries_random_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every entry with seeded random vectors, a chance-level baseline."""
    out = _classified(spark, base_dir, SeededRandom())
    return sinks.append_scored(out, runtime.run_folder(spark, "scored_staging"))


def classify_entries_minilm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every entry with the small sentence encoder and append the results to scored staging."""
    out = _classified(spark, base_dir, _trained(spark, base_dir, MINILM.name))
    return sinks.append_scored(out, runtime.run_folder(spark, "scored_staging"))


def classify_entries_default_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every entry with the hub's default encoder and append flat-text results to scored staging."""
    out = _flat_text(_classified(spark, base_dir, _trained(spark, base_dir, HUB_DEFAULT.name)))
    return sinks.append_rows(out, runtime.run_folder(spark, "scored_staging"))


def classify_entries_instructed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every entry with topics and texts read after one retrieval instruction."""
    out = _classified(spark, base_dir, _trained(spark, base_dir, INSTRUCTED.name, RETRIEVAL_INSTRUCTION))
    return sinks.append_scored(out, runtime.run_folder(spark, "scored_staging"))


def _as_json(wide: DataFrame, run_id: int) -> DataFrame:
    """Wide results in the stored text form the loaders read, all under one ``run_id``."""
    return wide.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "entry_id", "feed_title", "model_name", "feed_content",
        "feed_title_and_content", *[F.to_json(c).alias(c) for c in RESULT_COLUMNS], "created_at",
    )


def classify_stale_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify only entries that are new or changed since their latest staged result."""
    rows, _ = stage_stale_entries(spark, base_dir, _scored_staging(spark, base_dir), runtime.run_folder(spark, "scored_staging"))
    return rows


def stage_stale_entries(
    spark: SparkSession, base_dir: str, staging: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Bring the results of the small sentence encoder in ``staging`` up to date.

    Entries without a current result are classified and appended to ``folder``
    under one run id, in the stored text form. Returns the new results with the
    ``reason`` of each, and the table in ``folder``.
    """
    cleaned = clean_entries(read_entries(spark, base_dir, _CLASSIFY_COLUMNS))
    stale = stg.outdated(cleaned, stg.valid_scored(staging), MINILM.name)
    encoder = _trained(spark, base_dir, MINILM.name)
    matrix = cls.taxonomy_matrix(read_topics(spark, base_dir, check=False), encoder)
    matched = cls.match_variants(stale, matrix, encoder, PERCENT)
    wide = _materialised(cls.wide_results(matched, encoder.name, runtime.run_date(), ("reason",)))
    staged = sinks.append_rows(_as_json(wide, int(runtime.load_clock().timestamp() * 1000)), folder)
    return wide.select("entry_id", "reason", *RESULT_COLUMNS), staged


def retired_topics_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that entries would lose or gain if retired topics left the taxonomy."""
    topics = read_topics(spark, base_dir, check=False)
    kept = topics.filter(~F.col("status").eqNullSafe("retired"))
    entries = clean_entries(read_entries(spark, base_dir, ("entry_id", "title", "content")))
    return cls.label_impact(entries, cls.taxonomy_matrix(topics, HASHED), cls.taxonomy_matrix(kept, HASHED))


def update_taxonomy(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Adopt recurring generated topics, drop retired ones and bring the affected entries' results up to date.

    Writes to ``folder`` the new ``taxonomy``, the ``changes`` made to it, and the new
    results of affected entries as ``scored_staging``. Returns one row for each entry and
    text whose labels or scores change.
    """
    folder = folder or runtime.run_folder(spark, "taxonomy_update")
    before = read_topics(spark, base_dir)
    adopted = taxonomy.adopted_topics(_replies(spark, base_dir), before)
    after = sinks.append_rows(taxonomy.renewed_taxonomy(before, adopted), f"{folder}/taxonomy")
    changes = [one.join(other.select("topic_id"), "topic_id", "left_anti").select("topic_id", "topic", F.lit(what).alias("change"))
               for one, other, what in ((before, after, "dropped"), (after, before, "adopted"))]
    changes[0].unionByName(changes[1]).write.parquet(f"{folder}/changes")

    cleaned = clean_entries(read_entries(spark, base_dir, ("entry_id", "title", "content")))
    scored = _materialised(taxonomy.scored_entries(cleaned, before, HASHED, PERCENT))
    changed = _materialised(taxonomy.changed_results(scored, before, after, HASHED, PERCENT))
    sinks.append_scored(cls.wide_results(changed, HASHED.name, runtime.run_date()), f"{folder}/scored_staging")
    return changed.select("entry_id", F.inline("changes"))


def generated_topic_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxonomy labels that go with combinations of generated topics."""
    return taxonomy.topic_rules(_materialised(taxonomy.tagged_entries(_matched(spark, base_dir), _replies(spark, base_dir))))


def classify_entries_json(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Classify every entry and stage it in the stored text form the loaders read.

    Rows follow the scored-staging table (results as JSON array text, skipped
    variants as ``[]``), stamped with ``run_id`` (by default the run's start
    time in milliseconds), and are appended to a scored-staging folder.
    """
    wide = _classified(spark, base_dir)
    run = run_id if run_id is not None else int(runtime.load_clock().timestamp() * 1000)
    return sinks.append_rows(_as_json(wide, run), runtime.run_folder(spark, "scored_staging"))


def classify_entries_flat_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every entry and write results as flat comma-separated text."""
    return _flat_text(_classified(spark, base_dir))


def _flat_text(wide: DataFrame) -> DataFrame:
    cols = []
    for _, _, topics, scores in VARIANT_COLUMNS:
        cols += [labels_to_flat_text(topics).alias(topics), scores_to_flat_text(scores).alias(scores)]
    return wide.select("entry_id", "feed_title", "model_name", "feed_content", "feed_title_and_content", *cols)


def classify_entries_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxonomy results in the long working form: one row per selected label."""
    matched = _matched(spark, base_dir)
    return cls.long_results(matched)


def band_percent_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels each entry text selects as the band widens from 0 to 100 percent."""
    entries = clean_entries(read_entries(spark, base_dir, ("entry_id", "title", "content")))
    return cls.band_sweep(entries, cls.taxonomy_matrix(read_topics(spark, base_dir, check=False), HASHED))


def unmatched_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose title selects no label, and why."""
    return reports.unmatched_titles(_matched_titles(spark, base_dir))


def label_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: how many titles select it and how strongly."""
    return reports.label_scores(_matched_titles(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: approximate median and 90th percentile of its title scores."""
    return reports.score_quantiles(_matched_titles(spark, base_dir))


def topic_trends_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and label: entries the label is attached to."""
    return reports.topic_trends(_matched(spark, base_dir))


def topic_path_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries at every level of the topic paths, from whole areas to single topics."""
    entries = clean_entries(read_entries(spark, base_dir, ("entry_id", "title", "content")))
    matrix = cls.taxonomy_matrix(read_topics(spark, base_dir, check=False), HASHED, "topic")
    return reports.topic_paths(cls.match_variants(entries, matrix, HASHED, PERCENT))


def feed_topic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed's five most frequent labels."""
    return reports.feed_profile(_matched(spark, base_dir))


def taxonomy_vs_generated_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entry: overlap of taxonomy title labels and generated topics."""
    replies = read_input(spark, base_dir, "model_replies")
    return reports.taxonomy_vs_generated(_matched_titles(spark, base_dir), replies)


# --- entry, feed and run reports ------------------------------------------


def syndicated_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles delivered as several entries, by shared content hash."""
    return reports.syndicated_articles(read_entries(spark, base_dir, ("entry_id", "feed_id", "hash", "created_at")))


def feed_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: entries, revisions, repeated exports, empty bodies and time range."""
    sources = read_input(spark, base_dir, "feed_sources")
    exports = read_input(spark, base_dir, "feed_entries", ("entry_id", "feed_id", "content", "created_at", "changed_at"))
    return reports.feed_activity(sources, exports)


def repeated_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned titles shared by several entries, and the entry the tagger keeps."""
    return reports.repeated_titles(read_entries(spark, base_dir, ("entry_id", "title", "created_at")))


def taxonomy_label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels carried by several taxonomy rows."""
    return reports.label_conflicts(topic_labels(read_topics(spark, base_dir)))


def failed_runs_to_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose last attempt did not succeed."""
    return reports.failed_runs(read_input(spark, base_dir, "job_runs"))


def pending_tag_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries still waiting for a usable model reply."""
    entries = read_entries(spark, base_dir, ("entry_id",))
    return tagging.pending_requests(entries, read_input(spark, base_dir, "model_replies"))


def staging_lineage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows whose run or entry is unknown."""
    return reports.lineage_gaps(
        read_input(spark, base_dir, "scored_staging", ("run_id", "entry_id")),
        read_input(spark, base_dir, "general_staging", ("run_id", "entry_id")),
        read_input(spark, base_dir, "feed_entries", ("entry_id",)),
        read_input(spark, base_dir, "job_runs", ("run_id",)),
    )


def approx_distinct_titles_by_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, an estimate of its distinct cleaned titles."""
    e = read_entries(spark, base_dir, ("entry_id", "feed_id", "title"))
    return reports.approx_distinct_titles(e.withColumn("title_text", clean_html(F.col("title"))))


# --- staging ----------------------------------------------------------------


def _scored_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "scored_staging")


def _general_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "general_staging")


def quarantine_scored_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid taxonomy staging rows with the reason, written to a side table."""
    q = stg.quarantine(stg.validate_scored(_scored_staging(spark, base_dir)))
    return sinks.append_rows(q, runtime.run_folder(spark, "quarantine_scored"))


def quarantine_general_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid generated-topics staging rows with the reason, written to a side table."""
    q = stg.quarantine(stg.validate_general(_general_staging(spark, base_dir)))
    return sinks.append_rows(q, runtime.run_folder(spark, "quarantine_general"))


def unpivot_scored_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw scored staging row as its three variants."""
    return stg.unpivot_scored(_scored_staging(spark, base_dir))


def explode_scored_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid taxonomy results, one row per ranked label."""
    return stg.explode_scored(stg.valid_scored(_scored_staging(spark, base_dir)))


def explode_general_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid generated topics, one row per topic position."""
    return stg.explode_general(stg.valid_general(_general_staging(spark, base_dir)))


def latest_staged_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entry's latest valid taxonomy result per model."""
    return stg.latest_results(stg.valid_scored(_scored_staging(spark, base_dir)))


def run_label_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels gained and lost between consecutive runs of one model."""
    return stg.label_changes(stg.valid_scored(_scored_staging(spark, base_dir)))


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label agreement between encoders on each entry's latest results."""
    valid = stg.valid_scored(_scored_staging(spark, base_dir)).repartition("entry_id")
    return stg.model_pairs(stg.latest_results(valid))


def export_scored_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid taxonomy results as JSON array text."""
    return stg.export_json(stg.valid_scored(_scored_staging(spark, base_dir)))


def export_scored_flat_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid taxonomy results as flat comma-separated text."""
    return stg.export_flat_text(stg.valid_scored(_scored_staging(spark, base_dir)))


# --- the tagger -------------------------------------------------------------


def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "model_replies")


def parse_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable reply as a clean topic list."""
    return tagging.parse_replies(_replies(spark, base_dir))


def flatten_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable reply in the flat-text taggers' stored form."""
    return tagging.flatten_replies(_replies(spark, base_dir))


def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model prompt of each entry."""
    return tagging.build_prompts(read_entries(spark, base_dir, ("entry_id", "title")))


def _answers(spark: SparkSession, folder: str | None) -> AnswerLog:
    """The log of model answers in ``folder``, or a new one."""
    return AnswerLog(spark, folder or runtime.run_folder(spark, "model_answers"))


def complete_prompts(spark: SparkSession, base_dir: str, client: CompletionClient, answers: str | None = None) -> DataFrame:
    """Every entry's prompt with the reply of ``client``, kept in a table.

    ``answers`` names the folder of an earlier run's answers, which are not asked for again.
    """
    prompts = _materialised(tagging.build_prompts(read_entries(spark, base_dir, ("entry_id", "title"))))
    replies = tagging.complete_prompts(prompts, client, _answers(spark, answers))
    return sinks.append_rows(replies, runtime.run_folder(spark, "completions"))


def generate_topics(
    spark: SparkSession, base_dir: str, client: CompletionClient, n: int | None = None, answers: str | None = None
) -> DataFrame:
    """Ask ``client`` for the topics of all titles, or of the ``n`` newest entries' alone, and append them to general staging."""
    entries = read_entries(spark, base_dir, ("entry_id", "title", "created_at"))
    out = tagging.generate_topics(entries, client, _answers(spark, answers), n, runtime.run_date())
    return sinks.append_general(out, runtime.run_folder(spark, "general_staging"))


def resume_tagging(
    spark: SparkSession, base_dir: str, client: CompletionClient, answers: str | None = None, staging: str | None = None
) -> DataFrame:
    """Finish a tagging run: ask ``client`` only about titles without a logged reply, and append one row per title to general staging.

    If the client fails, ``RequestsStopped`` is raised and nothing is staged; the next
    run with the same folder ``answers`` asks about the remaining titles only.
    """
    entries = read_entries(spark, base_dir, ("entry_id", "title", "created_at"))
    tagged = _materialised(tagging.resume_tagging(entries, _replies(spark, base_dir), client, _answers(spark, answers)))
    sinks.append_general(tagging.as_staged(tagged, runtime.run_date()), staging or runtime.run_folder(spark, "general_staging"))
    return tagged


def tag_entries_from_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One generated-topics row per raw title, appended to general staging."""
    entries = read_entries(spark, base_dir, ("entry_id", "title", "created_at"))
    out = tagging.tag_from_replies(entries, _replies(spark, base_dir), runtime.run_date())
    return sinks.append_general(out, runtime.run_folder(spark, "general_staging"))


def tag_entries_json(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Tag entries from recorded replies and stage them in the stored text form the loader reads.

    The counterpart of ``classify_entries_json``: topics as JSON array text, a
    missing title as '', every row stamped with ``run_id``.
    """
    run = run_id if run_id is not None else int(runtime.load_clock().timestamp() * 1000)
    staged = tag_entries_from_replies(spark, base_dir).select(
        F.lit(run).cast("bigint").alias("run_id"), "entry_id", F.coalesce("feed_title", F.lit("")).alias("feed_title"),
        "model_name", F.to_json("related_topic_with_title").alias("related_topic_with_title"), "created_at",
    )
    return sinks.append_rows(staged, runtime.run_folder(spark, "general_staging"))


def tag_entries_flat_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat-text topics row per cleaned title, appended to general staging."""
    entries = read_entries(spark, base_dir, ("entry_id", "title", "created_at"))
    out = tagging.tag_flat_text(entries, _replies(spark, base_dir), runtime.run_date())
    return sinks.append_rows(out, runtime.run_folder(spark, "general_staging"))


def title_topic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of entries: a map of cleaned title to flat-text topics."""
    entries = read_entries(spark, base_dir, ("entry_id", "title", "created_at"))
    return tagging.title_topic_map(entries, _replies(spark, base_dir))


def generated_topic_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many entries each generated topic is attached to."""
    return tagging.topic_counts(_replies(spark, base_dir))


# --- the vault --------------------------------------------------------------


def _keyed_scored(valid: DataFrame) -> DataFrame:
    rows = stg.loaded_rows(valid).withColumn("provenance", F.lit("taxonomy"))
    return assign_keys(rows)


def _keyed_general(valid: DataFrame) -> DataFrame:
    rows = valid.select(
        "run_id", "entry_id", "model_name", F.lit("feed_title").alias("content_type"),
        F.col("feed_title").alias("content"), F.col("related_topic_with_title").alias("classification"),
        F.lit(None).cast("array<double>").alias("scores"), F.lit("general").alias("provenance"),
    )
    return assign_keys(rows)


def assign_vault_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable hub, satellite and link keys of every loaded row."""
    scored = _keyed_scored(stg.valid_scored(_scored_staging(spark, base_dir)))
    general = _keyed_general(stg.valid_general(_general_staging(spark, base_dir)))
    cols = ["run_id", "entry_id", "provenance", "content_type", "model_name",
            "hub_content_id", "sat_content_id", "hub_classification_id", "sat_classification_id",
            "link_content_classification_id", "link_sat_id"]
    return scored.select(*cols).unionByName(general.select(*cols))


_LOADED = ("run_id", "entry_id", "content_type", "model_name", "content", "classification")
_KEYS = ("provenance", "hub_content_id", "hub_classification_id", "link_content_classification_id")


def _materialised(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to the work folder and read them back, so the quarantine,
    the keys and the six table writes share one validation pass and a lost
    executor never recomputes it."""
    folder = runtime.run_folder(rows.sparkSession, "validated")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def load_scored(spark: SparkSession, vault: Vault, staging: DataFrame) -> DataFrame:
    """Quarantine, then load valid taxonomy rows (three per row) into ``vault``."""
    validated = _materialised(stg.validate_scored(staging))
    vault.append_quarantine("_quarantine_scored", stg.quarantine(validated))
    keyed = _keyed_scored(validated.filter(F.col("reason").isNull()).drop("reason"))
    load_keyed(vault, keyed, "taxonomy", runtime.load_clock(), runtime.current_user(spark))
    return keyed


def load_general(spark: SparkSession, vault: Vault, staging: DataFrame) -> DataFrame:
    """Quarantine, then load valid generated-topics rows (one per row) into ``vault``."""
    validated = _materialised(stg.validate_general(staging))
    vault.append_quarantine("_quarantine_general", stg.quarantine(validated))
    keyed = _keyed_general(validated.filter(F.col("reason").isNull()).drop("reason"))
    load_keyed(vault, keyed, "general", runtime.load_clock(), runtime.current_user(spark))
    return keyed


def _new_vault(spark: SparkSession) -> Vault:
    return Vault(spark, runtime.run_folder(spark, "vault")).create()


def load_scored_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load valid taxonomy staging into a new vault; one row per loaded row."""
    vault = _new_vault(spark)
    keyed = load_scored(spark, vault, _scored_staging(spark, base_dir))
    return keyed.select(*_LOADED, "scores", *_KEYS)


def load_general_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load valid generated-topics staging into a new vault; one row per loaded row."""
    vault = _new_vault(spark)
    keyed = load_general(spark, vault, _general_staging(spark, base_dir))
    return keyed.select(*_LOADED, *_KEYS)


def recover_flat_text(spark: SparkSession, vault: Vault, scored: DataFrame, general: DataFrame) -> DataFrame:
    """Load the flat-text rows of both staging tables, which validation rejects, into ``vault``.

    Rejected rows that cannot be read as flat text either go to the quarantine.
    """
    loaded = []
    for provenance, staging, recover, validate, keys in (
        ("taxonomy", scored, stg.recovered_scored, stg.validate_scored, _keyed_scored),
        ("general", general, stg.recovered_general, stg.validate_general, _keyed_general),
    ):
        recovered = _materialised(recover(staging))
        lost = stg.quarantine(validate(staging)).join(recovered, ["run_id", "entry_id"], "left_anti")
        vault.append_quarantine("_quarantine_scored" if provenance == "taxonomy" else "_quarantine_general", lost)
        keyed = keys(recovered)
        load_keyed(vault, keyed, provenance, runtime.load_clock(), runtime.current_user(spark))
        loaded.append(keyed)
    return loaded[0].unionByName(loaded[1])


def recover_flat_text_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the flat-text results of earlier runs into a new vault; one row per loaded row."""
    loaded = recover_flat_text(spark, _new_vault(spark), _scored_staging(spark, base_dir), _general_staging(spark, base_dir))
    return loaded.select(
        "provenance", "run_id", "entry_id", "content_type", "model_name", "content",
        F.col("classification").alias("topics"), "scores",
    )


def scored_topics_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The taxonomy report view over a vault loaded from scored staging."""
    vault = _new_vault(spark)
    load_scored(spark, vault, _scored_staging(spark, base_dir))
    return scored_topics_view(vault)


def general_topics_view_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generated-topics report view over a vault loaded from general staging."""
    vault = _new_vault(spark)
    load_general(spark, vault, _general_staging(spark, base_dir))
    return general_topics_view(vault)


def publish_entry_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify and tag every entry, stage both results, and load them into a new vault; one row per loaded row.

    Both model names are registered, and both reporting views read the new vault afterwards.
    """
    vault = _new_vault(spark)
    run = int(runtime.load_clock().timestamp() * 1000)
    loaded = load_scored(spark, vault, classify_entries_json(spark, base_dir, run)).unionByName(
        load_general(spark, vault, tag_entries_json(spark, base_dir, run + 1))
    )
    scored_topics_view(vault)
    general_topics_view(vault)
    return loaded.select(
        "provenance", "entry_id", "content_type", "model_name", "content", F.col("classification").alias("topics"), "scores"
    )


def upsert_algorithms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply registry change batches; write the registry as a new snapshot.

    Rejected batches are written beside the snapshot.
    """
    registry, rejected = apply_algorithm_changes(read_input(spark, base_dir, "algorithm_changes"))
    folder = runtime.run_folder(spark, "algorithm_registry")
    rejected.write.mode("append").parquet(f"{folder}/rejected_batches")
    return sinks.append_rows(registry, f"{folder}/snapshot")


def algorithm_names_at_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name each run's model was registered under when the run started."""
    return names_at_run(read_input(spark, base_dir, "job_runs"), read_input(spark, base_dir, "algorithm_changes"))


def register_unseen_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model names in valid staging that the registry lacks, appended to the registry."""
    registry, _ = apply_algorithm_changes(read_input(spark, base_dir, "algorithm_changes"))
    unseen = unseen_models(
        registry,
        stg.valid_scored(_scored_staging(spark, base_dir)),
        stg.valid_general(_general_staging(spark, base_dir)),
    )
    vault = _new_vault(spark)
    clock = runtime.load_clock()
    vault.set_names(registry, clock)
    vault.register(unseen, clock)
    return spark.read.parquet(vault.path("algorithm_log")).join(
        unseen.select("algorithm_id"), "algorithm_id", "left_semi"
    ).select("algorithm_id", "algorithm_name")


def build_vault(spark: SparkSession, base_dir: str) -> tuple[Vault, DataFrame]:
    """A vault built by every load job over the given tables, and its run records."""
    vault = _new_vault(spark)
    return vault, fill_vault(spark, vault, base_dir)


def fill_vault(spark: SparkSession, vault: Vault, base_dir: str) -> DataFrame:
    """Run every load job over the given tables into ``vault``; returns the run records."""
    clock, user = runtime.load_clock(), runtime.current_user(spark)
    registry, _ = apply_algorithm_changes(read_input(spark, base_dir, "algorithm_changes"))
    vault.set_names(registry, clock)
    scored = load_scored(spark, vault, _scored_staging(spark, base_dir))
    general = load_general(spark, vault, _general_staging(spark, base_dir))
    records = job_records(read_input(spark, base_dir, "job_runs"))
    loaded = scored.unionByName(general)
    record_jobs(vault, records, loaded, clock, user)
    return records


def rebuild_vault(spark: SparkSession, base_dir: str, vault: Vault | None = None) -> DataFrame:
    """Empty ``vault`` (by default a new one), load all staged results anew and count the rows of each table."""
    vault = (vault or _new_vault(spark)).empty()
    fill_vault(spark, vault, base_dir)
    counts = [vault.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for t in VAULT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def purge_removed_entries(
    spark: SparkSession, base_dir: str, derived: str | None = None, vault: Vault | None = None, folder: str | None = None
) -> DataFrame:
    """Delete all that was derived from removed entries; returns the rows deleted and left in each table.

    The reply log and both staging tables are read from ``derived`` (by default
    ``base_dir``), and what remains of them is written to ``folder``, under the same
    names. ``vault`` is purged in place; by default a new one is loaded first.
    """
    derived, folder = derived or base_dir, folder or runtime.run_folder(spark, "purged")
    if vault is None:
        vault, _ = build_vault(spark, derived)
    removed = _materialised(purge.removed_entries(read_entries(spark, base_dir, ("entry_id", "status"))))

    def sizes() -> dict[str, int]:
        return {t: vault.read(t).count() for t in VAULT_TABLES}

    before = sizes()
    purge.purge_vault(vault, removed, _scored_staging(spark, derived), _general_staging(spark, derived))
    after = sizes()
    for name in ("model_replies", "scored_staging", "general_staging"):
        held = read_input(spark, derived, name)
        kept = sinks.append_rows(held.join(removed, "entry_id", "left_anti").select(held.columns), table_path(folder, name))
        before[name], after[name] = held.count(), kept.count()
    rows = [(name, before[name] - after[name], after[name]) for name in before]
    return spark.createDataFrame(rows, "table_name string, n_deleted long, n_left long")


def record_job_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run lineage: one job hub and detail row per run, linked to what it loaded."""
    _, records = build_vault(spark, base_dir)
    return records


def check_vault_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of keys, references and required values in a fully built vault."""
    vault, _ = build_vault(spark, base_dir)
    return check_constraints(vault)


# --- graph, learning and streams --------------------------------------------


def topic_cooccurrence_components(spark: SparkSession, base_dir: str, min_entries: int = 3) -> DataFrame:
    """Families of labels repeatedly selected together (connected components)."""
    arrays = graph.label_arrays(_matched(spark, base_dir))
    arrays = _checkpointed(arrays)
    return graph.connected_components(graph.graph_nodes(arrays), graph.co_selection_edges(arrays, min_entries))


def topic_cooccurrence_rank(spark: SparkSession, base_dir: str, min_entries: int = 3) -> DataFrame:
    """Hub labels of the co-selection graph, by weighted PageRank."""
    arrays = _checkpointed(graph.label_arrays(_matched(spark, base_dir)))
    return graph.page_rank(graph.graph_nodes(arrays), graph.co_selection_edges(arrays, min_entries))


def _checkpointed(df: DataFrame) -> DataFrame:
    runtime.work_dir(df.sparkSession)
    return df.checkpoint()


def cluster_unmatched_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of the entries whose title matches no label, as candidate new topics."""
    unmatched = reports.unmatched_titles(_matched_titles(spark, base_dir))
    entries = read_entries(spark, base_dir, ("entry_id", "title", "content"))
    # Joined before they are cleaned, so only the bodies of unmatched entries are.
    texts = clean_entries(entries.join(unmatched, "entry_id")).select(
        "entry_id", "reason", F.concat_ws(" ", "title_text", "content_text").alias("text")
    )
    return learn.cluster_vectors(_checkpointed(texts)).select(
        "entry_id", "reason", "cluster", "cluster_size"
    )


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    entries = clean_entries(read_entries(spark, base_dir, ("entry_id", "feed_id", "title", "content")))
    return learn.labelled_entries(entries, read_input(spark, base_dir, "feed_sources"))


def train_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a feed-category model trained on entry text; the model is saved."""
    labelled = _checkpointed(_labelled(spark, base_dir))
    _, held = learn.train_category_model(labelled, runtime.run_folder(spark, "category_model"))
    return held


def predict_entry_category(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted category of entries whose feed has none, by the model saved at ``model_path`` or a newly trained one."""
    labelled = _checkpointed(_labelled(spark, base_dir))
    if model_path is None:
        model_path = runtime.run_folder(spark, "category_model")
        learn.train_category_model(labelled, model_path)
    model = learn.PipelineModel.load(model_path)
    return learn.predict_uncategorised(model, labelled)


def stream_dedupe_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the entry export, passing each entry version once."""
    folder = runtime.run_folder(spark, "stream_dedupe")
    return streams.stream_dedupe(spark, base_dir, f"{folder}/entries", f"{folder}/checkpoint")


def stream_classify_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the entry export and classify each new entry version once."""
    folder = runtime.run_folder(spark, "stream_classify")
    return streams.stream_classify(
        spark, base_dir, read_topics(spark, base_dir), f"{folder}/scored_staging", f"{folder}/checkpoint"
    )


def stream_topic_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the entry export and count, per hour and label, entries whose title selects it."""
    folder = runtime.run_folder(spark, "stream_hourly")
    return streams.stream_hourly_counts(
        spark, base_dir, read_topics(spark, base_dir), f"{folder}/keys", f"{folder}/checkpoint"
    )


def stream_tag_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream model replies and keep each entry's current generated topics."""
    folder = runtime.run_folder(spark, "stream_tag")
    return streams.stream_tag(spark, base_dir, f"{folder}/replies", f"{folder}/checkpoint")


def stream_delivery_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the entry export and follow each feed's delivery bursts and the silences between them."""
    folder = runtime.run_folder(spark, "stream_bursts")
    return streams.stream_bursts(spark, base_dir, f"{folder}/deliveries", f"{folder}/checkpoint")


def stream_load_vault(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both staging tables into a new vault."""
    vault = _new_vault(spark)
    return streams.stream_load(
        spark, base_dir,
        lambda batch: load_scored(spark, vault, batch),
        lambda batch: load_general(spark, vault, batch),
        f"{vault.root}/_loaded", f"{vault.root}/_stream_checkpoint",
    )
