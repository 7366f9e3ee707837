"""Declared schemas of every table the engine reads or writes.

Inputs are read with these schemas and a file whose column has another type
is rejected, so a changed export fails loudly instead of silently casting.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()
_D = T.DateType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SOURCES = _struct(
    ("feed_id", _L), ("user_id", _L), ("feed_url", _S), ("site_url", _S), ("title", _S),
    ("category", _S), ("lang", _S), ("created_at", _TS), ("disabled", _B),
)

TAXONOMY_TOPICS = _struct(("topic_id", _L), ("topic", _S), ("url", _S), ("status", _S))

FEED_ENTRIES = _struct(
    ("entry_id", _L), ("feed_id", _L), ("user_id", _L), ("hash", _S), ("url", _S),
    ("title", _S), ("author", _S), ("content", _S), ("status", _S), ("starred", _B),
    ("created_at", _TS), ("published_at", _TS), ("changed_at", _TS), ("reading_time", _I),
    ("tags", T.ArrayType(_S)),
)

MODEL_REPLIES = _struct(
    ("reply_id", _L), ("entry_id", _L), ("model_name", _S), ("requested_at", _TS),
    ("attempt", _I), ("choice_index", _I), ("text", _S), ("finish_reason", _S),
    ("prompt_tokens", _I), ("completion_tokens", _I),
)

# Staging as the classifiers and tagger stored it: every result is text
# (JSON arrays or flat comma-separated text, depending on the run).
SCORED_STAGING = _struct(
    ("run_id", _L), ("entry_id", _L), ("feed_title", _S), ("model_name", _S),
    ("feed_content", _S), ("feed_title_and_content", _S),
    ("related_topic_with_title", _S), ("prediction_score_title", _S),
    ("related_topic_with_content", _S), ("prediction_score_content", _S),
    ("related_topic_with_title_and_content", _S), ("prediction_score_title_content", _S),
    ("created_at", _D),
)

GENERAL_STAGING = _struct(
    ("run_id", _L), ("entry_id", _L), ("feed_title", _S), ("model_name", _S),
    ("related_topic_with_title", _S), ("created_at", _D),
)

JOB_RUNS = _struct(
    ("run_id", _L), ("attempt", _I), ("job_name", _S), ("model_name", _S), ("run_date", _D),
    ("started_at", _TS), ("ended_at", _TS), ("status", _S), ("entry_limit", _I),
    ("rows_written", _L),
)

ALGORITHM_CHANGES = _struct(
    ("change_id", _L), ("batch_id", _L), ("algorithm_id", _S), ("algorithm_name", _S),
    ("changed_at", _TS),
)

ENCODER_WEIGHTS = _struct(
    ("weight_id", _L), ("model_name", _S), ("token", _S), ("vector", T.ArrayType(T.FloatType())),
)

EMBEDDINGS = _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "feed_sources": FEED_SOURCES,
    "taxonomy_topics": TAXONOMY_TOPICS,
    "feed_entries": FEED_ENTRIES,
    "model_replies": MODEL_REPLIES,
    "scored_staging": SCORED_STAGING,
    "general_staging": GENERAL_STAGING,
    "job_runs": JOB_RUNS,
    "algorithm_changes": ALGORITHM_CHANGES,
    "encoder_weights": ENCODER_WEIGHTS,
    "embeddings": EMBEDDINGS,
}

# Result columns of a wide taxonomy row, as (variant, topics column, scores column).
VARIANT_COLUMNS: tuple[tuple[str, str, str, str], ...] = (
    ("feed_title", "feed_title", "related_topic_with_title", "prediction_score_title"),
    ("feed_content", "feed_content", "related_topic_with_content", "prediction_score_content"),
    (
        "feed_title_and_content",
        "feed_title_and_content",
        "related_topic_with_title_and_content",
        "prediction_score_title_content",
    ),
)
CONTENT_TYPES = tuple(v[0] for v in VARIANT_COLUMNS)
RESULT_COLUMNS = tuple(c for v in VARIANT_COLUMNS for c in v[2:])

_ARR_S = T.ArrayType(_S)
_ARR_D = T.ArrayType(T.DoubleType())

# Scored staging as this engine writes it: results stay typed arrays.
SCORED_RESULTS = _struct(
    ("entry_id", _L), ("feed_title", _S), ("model_name", _S), ("feed_content", _S),
    ("feed_title_and_content", _S),
    ("related_topic_with_title", _ARR_S), ("prediction_score_title", _ARR_D),
    ("related_topic_with_content", _ARR_S), ("prediction_score_content", _ARR_D),
    ("related_topic_with_title_and_content", _ARR_S), ("prediction_score_title_content", _ARR_D),
    ("created_at", _D),
)

AUDIT = (("created_at", _TS), ("created_by", _S), ("provenance", _S))

# The eleven Data Vault tables: name -> (schema, primary key, references).
# A reference is (column, referenced table, referenced column).
VAULT_TABLES: dict[str, tuple[T.StructType, str, tuple[tuple[str, str, str], ...]]] = {
    "algorithm": (_struct(("algorithm_id", _S), ("algorithm_name", _S)), "algorithm_id", ()),
    "hub_content": (_struct(("hub_content_id", _S), *AUDIT), "hub_content_id", ()),
    "hub_classification": (
        _struct(("hub_classification_id", _S), *AUDIT), "hub_classification_id", ()),
    "hub_job": (_struct(("hub_job_id", _S), ("hub_job_name", _S), *AUDIT), "hub_job_id", ()),
    "sat_content_content_attribute": (
        _struct(("sat_content_id", _S), ("hub_content_id", _S), ("content", _S),
                ("content_type", _S), *AUDIT),
        "sat_content_id",
        (("hub_content_id", "hub_content", "hub_content_id"),),
    ),
    "sat_classification_classification_attribute": (
        _struct(("sat_classification_id", _S), ("hub_classification_id", _S),
                ("classification", _ARR_S), *AUDIT),
        "sat_classification_id",
        (("hub_classification_id", "hub_classification", "hub_classification_id"),),
    ),
    "sat_job_job_detail": (
        _struct(("sat_job_id", _S), ("hub_job_id", _S), ("run_date_time", _D), ("status", _S),
                *AUDIT),
        "sat_job_id",
        (("hub_job_id", "hub_job", "hub_job_id"),),
    ),
    "link_classified_content": (
        _struct(("link_content_classification_id", _S), ("hub_content_id", _S),
                ("hub_classification_id", _S), *AUDIT),
        "link_content_classification_id",
        (("hub_content_id", "hub_content", "hub_content_id"),
         ("hub_classification_id", "hub_classification", "hub_classification_id")),
    ),
    "link_classified_content_job": (
        _struct(("link_content_classification_job_id", _S), ("hub_content_id", _S),
                ("hub_classification_id", _S), ("hub_job_id", _S), ("algorithm", _S), *AUDIT),
        "link_content_classification_job_id",
        (("hub_content_id", "hub_content", "hub_content_id"),
         ("hub_classification_id", "hub_classification", "hub_classification_id"),
         ("hub_job_id", "hub_job", "hub_job_id"),
         ("algorithm", "algorithm", "algorithm_id")),
    ),
    "sat_classified_content_classified_content_algorithm": (
        _struct(("content_classification_link_sat_id", _S),
                ("link_content_classification_id", _S), ("algorithm", _S), ("scores", _ARR_D),
                *AUDIT),
        "content_classification_link_sat_id",
        (("link_content_classification_id", "link_classified_content",
          "link_content_classification_id"),
         ("algorithm", "algorithm", "algorithm_id")),
    ),
    "sat_classified_content_classified_general_topics": (
        _struct(("general_content_classification_link_sat_id", _S),
                ("link_content_classification_id", _S), ("algorithm", _S), *AUDIT),
        "general_content_classification_link_sat_id",
        (("link_content_classification_id", "link_classified_content",
          "link_content_classification_id"),
         ("algorithm", "algorithm", "algorithm_id")),
    ),
}
