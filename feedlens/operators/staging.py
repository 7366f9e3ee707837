"""Staging tables: validation, parsing and the long, latest and exported forms.

Staged results are text. Some runs wrote JSON arrays, others flat text, and
some values are cut short or null. Validation parses each result once into a
Variant (JVM-side) and checks element types exactly, so a row is either loaded
with typed arrays or set aside with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.results import labels_to_flat_text, parse_reply, scores_to_flat_text
from feedlens.sources.schemas import RESULT_COLUMNS, VARIANT_COLUMNS

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _elements(text: Column) -> Column:
    """``array<variant>`` of a JSON array text; null when not a JSON array.

    The parser ignores what follows a complete value. Only text that is one
    whole value parses both as the element of an array and as an object's field.
    """
    element = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit("]")))
    field = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), text, F.lit("}")))
    array = F.call_function("try_variant_get", element, F.lit("$[0]"), F.lit("array<variant>"))
    return F.when(field.isNotNull(), array)


def _types(elements: Column) -> Column:
    return F.transform(elements, lambda e: F.call_function("schema_of_variant", e))


def _all_strings(types: Column) -> Column:
    return F.forall(types, lambda t: t == F.lit("STRING"))


def _all_numbers(types: Column) -> Column:
    return F.forall(types, lambda t: t.isin(*_NUMERIC) | t.startswith("DECIMAL"))


def _strings(elements: Column) -> Column:
    return F.transform(elements, lambda e: F.call_function("variant_get", e, F.lit("$"), F.lit("string")))


def _numbers(elements: Column) -> Column:
    return F.transform(elements, lambda e: F.call_function("variant_get", e, F.lit("$"), F.lit("double")))


def _is_marker(elements: Column, types: Column) -> Column:
    """The classifier's skipped-variant marker: exactly ``["", ""]``."""
    return (
        (F.size(elements) == 2)
        & _all_strings(types)
        & F.forall(_strings(elements), lambda s: s == F.lit(""))
    )


def validate_scored(staging: DataFrame) -> DataFrame:
    """Scored staging with ``reason`` (null when valid) and the six parsed arrays.

    Exact repeated rows (equal run_id and entry_id) count once. Checks, first
    failure wins: ``null_title``, ``null_result``, ``not_json``, ``bad_element``
    (a non-string label or non-number score; when ``feed_content`` is '' the
    content and combined results may each be the skipped marker ``["", ""]``,
    read as an empty array) and ``length_mismatch``.
    """
    rows = staging.dropDuplicates(["run_id", "entry_id"])
    el = {c: _elements(F.col(c)) for c in RESULT_COLUMNS}
    df = rows.select("*", *[el[c].alias(f"_e_{c}") for c in RESULT_COLUMNS])
    df = df.select("*", *[_types(F.col(f"_e_{c}")).alias(f"_t_{c}") for c in RESULT_COLUMNS])
    skipped = F.col("feed_content") == F.lit("")
    elem_ok = []
    parsed = []
    lengths_ok = []
    for i, (_, _, topics_col, scores_col) in enumerate(VARIANT_COLUMNS):
        te, tt = F.col(f"_e_{topics_col}"), F.col(f"_t_{topics_col}")
        se, st = F.col(f"_e_{scores_col}"), F.col(f"_t_{scores_col}")
        if i == 0:
            t_marker = s_marker = F.lit(False)
        else:
            t_marker = skipped & _is_marker(te, tt)
            s_marker = skipped & _is_marker(se, st)
        elem_ok.append((t_marker | _all_strings(tt)) & (s_marker | _all_numbers(st)))
        topics = F.when(t_marker, F.array().cast("array<string>")).otherwise(_strings(te))
        scores = F.when(s_marker, F.array().cast("array<double>")).otherwise(_numbers(se))
        parsed += [topics.alias(topics_col), scores.alias(scores_col)]
        lengths_ok.append(F.size(topics) == F.size(scores))
    reason = (
        F.when(F.col("feed_title").isNull(), "null_title")
        .when(F.exists(F.array(*[F.col(c) for c in RESULT_COLUMNS]), lambda x: x.isNull()), "null_result")
        .when(F.exists(F.array(*[F.col(f"_e_{c}").isNull() for c in RESULT_COLUMNS]), lambda x: x), "not_json")
        .when(~(elem_ok[0] & elem_ok[1] & elem_ok[2]), "bad_element")
        .when(~(lengths_ok[0] & lengths_ok[1] & lengths_ok[2]), "length_mismatch")
    )
    keep = ["run_id", "entry_id", "feed_title", "model_name", "feed_content", "feed_title_and_content", "created_at"]
    return df.select(*keep, reason.alias("reason"), *parsed)


def valid_scored(staging: DataFrame) -> DataFrame:
    """The rows of scored staging the vault can hold, with typed result arrays."""
    return validate_scored(staging).filter(F.col("reason").isNull()).drop("reason")


def quarantine(validated: DataFrame) -> DataFrame:
    """``(run_id, entry_id, reason)`` of the invalid rows."""
    return validated.filter(F.col("reason").isNotNull()).select("run_id", "entry_id", "reason")


def validate_general(staging: DataFrame) -> DataFrame:
    """General staging with ``reason`` (null when valid) and the parsed topic array.

    Checks: ``null_title``, ``null_result``, ``not_json`` (flat text such as
    'AI, Data,' and cut-short values) and ``bad_element`` (a non-string element).
    An empty array is valid.
    """
    rows = staging.dropDuplicates(["run_id", "entry_id"])
    e = _elements(F.col("related_topic_with_title"))
    df = rows.select("*", e.alias("_e")).select("*", _types(F.col("_e")).alias("_t"))
    reason = (
        F.when(F.col("feed_title").isNull(), "null_title")
        .when(F.col("related_topic_with_title").isNull(), "null_result")
        .when(F.col("_e").isNull(), "not_json")
        .when(~_all_strings(F.col("_t")), "bad_element")
    )
    return df.select(
        "run_id", "entry_id", "feed_title", "model_name", "created_at",
        reason.alias("reason"), _strings(F.col("_e")).alias("related_topic_with_title"),
    )


def valid_general(staging: DataFrame) -> DataFrame:
    """The rows of general staging the vault can hold, with the parsed topic array."""
    return validate_general(staging).filter(F.col("reason").isNull()).drop("reason")


def recovered_scored(staging: DataFrame) -> DataFrame:
    """The flat-text rows of scored staging, with typed arrays as ``valid_scored`` gives them.

    A row is flat when no result holds a bracket, brace or double quote. Its
    texts split at every ', '. ``(, )`` is an empty list, and so is an empty
    score text with an empty topic text beside it. The scores of the combined
    variant are null, as flat-text runs stored those of the title there. Rows
    with a null title or result, with a score that is no number or with lists of
    unequal length for the title or the content are left out.
    """
    rows = staging.dropDuplicates(["run_id", "entry_id"])
    whole = F.forall(F.array("feed_title", *RESULT_COLUMNS), lambda x: x.isNotNull())
    flat = F.forall(F.array(*RESULT_COLUMNS), lambda x: ~x.rlike(r'[\[\]{}"]'))
    parsed, sound = [], []
    for variant, _, topics, scores in VARIANT_COLUMNS:
        none = F.array().cast("array<string>")
        labels = F.when((F.col(topics) == "(, )") | ((F.col(topics) == "") & (F.col(scores) == "")), none).otherwise(
            F.split(topics, ", ", -1))
        numbers = F.when(F.col(scores).isin("(, )", ""), none).otherwise(F.split(scores, ", ", -1))
        if variant == "feed_title_and_content":
            values = F.lit(None).cast("array<double>")
        else:
            values = F.transform(numbers, lambda x: x.try_cast("double"))
            sound += [F.forall(numbers, lambda x: x.rlike(_NUMBER)), F.size(labels) == F.size(numbers)]
        parsed += [labels.alias(topics), values.alias(scores)]
    keep = ["run_id", "entry_id", "feed_title", "model_name", "feed_content", "feed_title_and_content", "created_at"]
    return rows.filter(whole & flat).filter(F.forall(F.array(*sound), lambda x: x)).select(*keep, *parsed)


def recovered_general(staging: DataFrame) -> DataFrame:
    """The flat-text rows of general staging, with the topic array as ``valid_general`` gives it.

    A row is flat when its result ends in ',' and does not start with '['.
    """
    text = F.col("related_topic_with_title")
    flat = F.col("feed_title").isNotNull() & text.endswith(",") & ~text.startswith("[")
    return staging.dropDuplicates(["run_id", "entry_id"]).filter(flat).select(
        "run_id", "entry_id", "feed_title", "model_name", "created_at", parse_reply(text).alias("related_topic_with_title")
    )


def unpivot_scored(staging: DataFrame) -> DataFrame:
    """Three raw rows per staged row, one per variant, in a single scan."""
    structs = [
        F.struct(
            F.lit(ct).alias("content_type"), F.col(text).alias("content"),
            F.col(topics).alias("classification"), F.col(scores).alias("scores"),
        )
        for ct, text, topics, scores in VARIANT_COLUMNS
    ]
    return staging.select("run_id", "entry_id", "model_name", F.inline(F.array(*structs)))


def loaded_rows(valid: DataFrame, *extra: str) -> DataFrame:
    """Valid scored rows unfolded to one typed row per variant (``extra`` columns kept)."""
    structs = [
        F.struct(
            F.lit(ct).alias("content_type"), F.col(text).alias("content"),
            F.col(topics).alias("classification"), F.col(scores).alias("scores"),
        )
        for ct, text, topics, scores in VARIANT_COLUMNS
    ]
    return valid.select("run_id", "entry_id", "model_name", *extra, F.inline(F.array(*structs)))


def explode_scored(valid: DataFrame) -> DataFrame:
    """One row per valid staged entry, variant and ranked label with its score."""
    rows = loaded_rows(valid)
    return rows.select(
        "run_id", "entry_id", "model_name", "content_type",
        F.posexplode("classification").alias("pos", "label"), "scores",
    ).select(
        "run_id", "entry_id", "model_name", "content_type",
        (F.col("pos") + 1).cast("int").alias("rank"), "label",
        F.element_at("scores", F.col("pos") + 1).alias("score"),
    )


def explode_general(valid: DataFrame) -> DataFrame:
    """One row per valid staged title and topic position."""
    return valid.select(
        "run_id", "entry_id", "feed_title", "model_name",
        F.posexplode("related_topic_with_title").alias("pos", "topic"),
    ).select(
        "run_id", "entry_id", "feed_title", "model_name",
        (F.col("pos") + 1).cast("int").alias("rank"), "topic",
    )


def latest_results(valid: DataFrame) -> DataFrame:
    """Each entry's most recent valid result per model: latest created_at, then run_id."""
    payload = F.struct("run_id", "created_at", *RESULT_COLUMNS)
    latest = valid.groupBy("entry_id", "model_name").agg(
        F.max_by(payload, F.struct("created_at", "run_id")).alias("r")
    )
    return latest.select(
        "entry_id", "model_name", "r.run_id", "r.created_at", *[f"r.{c}" for c in RESULT_COLUMNS]
    )


def outdated(cleaned: DataFrame, valid: DataFrame, model_name: str) -> DataFrame:
    """The cleaned entries that ``model_name`` has to classify, each with its ``reason``.

    ``new``: the entry has no valid result of that model. ``changed``: its latest
    result was made from another title or content. Only digests of staged texts
    are shuffled.
    """
    def digest(title: str, content: str) -> Column:
        return F.struct(F.sha2(title, 256).alias("title"), F.sha2(content, 256).alias("content"))

    current = valid.filter(F.col("model_name") == model_name).groupBy("entry_id").agg(
        F.max_by(digest("feed_title", "feed_content"), F.struct("created_at", "run_id")).alias("_current")
    )
    reason = F.when(F.col("_current").isNull(), "new").when(
        F.col("_current") != digest("title_text", "content_text"), "changed")
    joined = cleaned.join(current, "entry_id", "left").withColumn("reason", reason)
    return joined.filter(F.col("reason").isNotNull()).drop("_current")


def label_changes(valid: DataFrame) -> DataFrame:
    """Labels gained and lost between consecutive runs of one model, per entry and variant."""
    rows = loaded_rows(valid, "created_at").select(
        "entry_id", "model_name", "content_type", "run_id", "created_at",
        F.col("classification").alias("labels"),
    )
    w = Window.partitionBy("entry_id", "model_name", "content_type").orderBy("created_at", "run_id")
    prev = rows.select(
        "*",
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("labels").over(w).alias("previous_labels"),
    ).filter(F.col("previous_run_id").isNotNull())
    return prev.select(
        "entry_id", "model_name", "content_type", "run_id", "previous_run_id",
        F.array_sort(F.array_except("labels", "previous_labels")).alias("added"),
        F.array_sort(F.array_except("previous_labels", "labels")).alias("removed"),
    )


def model_pairs(latest: DataFrame) -> DataFrame:
    """Label agreement between every two encoders on each entry's latest results.

    The latest rows of one entry (one per model, so bounded by the number of
    encoders) are gathered per entry and paired in the row.
    """
    per_entry = latest.groupBy("entry_id").agg(
        F.array_sort(
            F.collect_list(F.struct("model_name", *[c for _, _, c, _ in VARIANT_COLUMNS]))
        ).alias("m")
    )
    pairs = per_entry.select(
        "entry_id",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("m"),
                    lambda a, i: F.transform(
                        F.slice(F.col("m"), i + 2, F.size(F.col("m"))), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
    )
    variants = F.array(
        *[
            F.struct(
                F.lit(ct).alias("content_type"),
                F.array_distinct(F.col(f"p.a.{topics}")).alias("x"),
                F.array_distinct(F.col(f"p.b.{topics}")).alias("y"),
            )
            for ct, _, topics, _ in VARIANT_COLUMNS
        ]
    )
    out = pairs.select(
        "entry_id", F.col("p.a.model_name").alias("model_a"), F.col("p.b.model_name").alias("model_b"),
        F.inline(variants),
    )
    n_common = F.size(F.array_intersect("x", "y"))
    n_union = F.size(F.array_union("x", "y"))
    return out.select(
        "entry_id", "content_type", "model_a", "model_b",
        n_common.cast("int").alias("n_common"), n_union.cast("int").alias("n_union"),
        F.when(n_union > 0, n_common / n_union).alias("jaccard"),
    )


def export_json(valid: DataFrame) -> DataFrame:
    """Valid results with every label and score array written as JSON text."""
    return valid.select("run_id", "entry_id", "model_name", *[F.to_json(c).alias(c) for c in RESULT_COLUMNS])


def export_flat_text(valid: DataFrame) -> DataFrame:
    """Valid results as flat comma-separated text."""
    cols = []
    for _, _, topics, scores in VARIANT_COLUMNS:
        cols += [labels_to_flat_text(topics).alias(topics), scores_to_flat_text(scores).alias(scores)]
    return valid.select("run_id", "entry_id", "model_name", *cols)


# Reference SQL (DuckDB, input tables as views).
UNPIVOT_SCORED_SQL = """
SELECT run_id, entry_id, model_name, 'feed_title' AS content_type, feed_title AS content,
       related_topic_with_title AS classification, prediction_score_title AS scores FROM scored_staging
UNION ALL
SELECT run_id, entry_id, model_name, 'feed_content', feed_content, related_topic_with_content,
       prediction_score_content FROM scored_staging
UNION ALL
SELECT run_id, entry_id, model_name, 'feed_title_and_content', feed_title_and_content,
       related_topic_with_title_and_content, prediction_score_title_content FROM scored_staging
"""

QUARANTINE_GENERAL_SQL = """
WITH rows AS (SELECT DISTINCT ON (run_id, entry_id) * FROM general_staging),
checked AS (
  SELECT run_id, entry_id,
         CASE WHEN feed_title IS NULL THEN 'null_title'
              WHEN related_topic_with_title IS NULL THEN 'null_result'
              WHEN NOT coalesce(json_valid(related_topic_with_title), false)
                   OR json_type(related_topic_with_title) <> 'ARRAY' THEN 'not_json'
              WHEN NOT coalesce(list_bool_and(list_transform(
                   json_type(related_topic_with_title, '$[*]'), lambda t: t = 'VARCHAR')), true) THEN 'bad_element'
         END AS reason
  FROM rows)
SELECT run_id, entry_id, reason FROM checked WHERE reason IS NOT NULL
"""

EXPLODE_GENERAL_SQL = """
WITH rows AS (SELECT DISTINCT ON (run_id, entry_id) * FROM general_staging),
valid AS (
  SELECT * FROM rows
  WHERE feed_title IS NOT NULL AND related_topic_with_title IS NOT NULL
    AND coalesce(json_valid(related_topic_with_title), false)
    AND json_type(related_topic_with_title) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_type(related_topic_with_title, '$[*]'),
                                               lambda t: t = 'VARCHAR')), true)),
items AS (
  SELECT run_id, entry_id, feed_title, model_name,
         unnest(json_extract_string(related_topic_with_title, '$[*]')) AS topic,
         unnest(range(1, CAST(json_array_length(related_topic_with_title) AS BIGINT) + 1)) AS rank
  FROM valid)
SELECT run_id, entry_id, feed_title, model_name, CAST(rank AS INTEGER) AS rank, topic FROM items
"""
