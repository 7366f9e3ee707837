"""Cosine scoring of texts against the taxonomy, and band selection.

Scoring is the expensive step: every text is compared with every topic. The
taxonomy is a dimension table whose size is checked before it is broadcast.
Texts are scored where they lie, by Arrow-batched pandas UDFs: a slice of texts
at a time is multiplied with the topic vectors, and only the labels in the band
return to Spark. No (text, topic) row is shuffled.

A taxonomy beyond the memory set aside for it is written to files that every
executor fetches. Its workers hold one block of topics at a time and go through
the blocks twice: first for the score range of each text, then for its band.

The band of a text holds the topics that score strictly above
``max - (max - min) * percent / 100`` of its own scores. Each label keeps its
best score and the smallest topic id that gives it; labels rank by score, ties
by topic id. A score is null when either vector is null, empty or all zeros, or
when their lengths differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import runtime
from feedlens.operators.encoders import Encoder

#: Topic vectors, in bytes of float64, that a worker holds at once. Larger taxonomies are read in blocks.
MAX_TAXONOMY_BYTES = 512 * 1024 * 1024
#: Texts that go through the blocks of a large taxonomy together.
BLOCK_TEXTS = 10_000
#: Topic vectors that are widened to float64 at once.
WIDENED_TOPICS = 1_024
#: Scores that a worker holds at once (one text's scores at least).
SLICE_SCORES = 1_000_000
#: Texts whose results a worker holds at once, unless the taxonomy is read in blocks.
RESULT_TEXTS = 500


class Topics:
    """Topic ids, labels and vectors in the order of the ids."""

    @property
    def texts_at_once(self) -> int:
        return RESULT_TEXTS

    def __init__(self, table: pa.Table):
        self.ids, labels = table["id"].to_numpy(), table["label"].to_pylist()
        vectors = table["vector"].combine_chunks()
        self.labels = np.empty(len(labels), dtype=object)
        self.labels[:] = labels
        numbers: dict = {}
        self.label_numbers = np.array([numbers.setdefault(x, len(numbers)) for x in labels], dtype=np.int64)
        self.n_labels = len(numbers)
        # Equal vectors are scored once, so that their scores are equal to the last bit.
        self.groups = []
        widths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        for width in np.unique(widths[widths > 0]).tolist():
            positions = np.flatnonzero(widths == width)
            values = vectors.take(pa.array(positions)).flatten().to_numpy(zero_copy_only=False)
            distinct, which = np.unique(values.reshape(-1, width), axis=0, return_inverse=True)
            self.groups.append((width, positions, which.reshape(-1), distinct, _lengths(distinct.astype(np.float64))))

    def scores(self, vectors: Sequence) -> np.ndarray:
        """One row for each vector with its score for every topic, NaN where there is none."""
        out = np.full((len(vectors), len(self.ids)), np.nan)
        widths = np.array([-1 if v is None else len(v) for v in vectors])
        for width, positions, which, topics, topic_lengths in self.groups:
            rows = np.flatnonzero(widths == width)
            if rows.size:
                x = np.stack([np.asarray(vectors[i], dtype=np.float64) for i in rows])
                # One text at a time, as each further matrix of this size would take as much room as the scores.
                for row, products, length in zip(rows, _products(x, topics), _lengths(x)):
                    norms = length * topic_lengths
                    norms[norms == 0] = np.nan
                    out[row, positions] = (products / norms)[which]
        return out

    def slices(self, items: Sequence, encode: Callable[[Sequence], Sequence]) -> Iterator[np.ndarray]:
        """The scores of all items in order, a bounded number at a time."""
        rows = max(1, SLICE_SCORES // max(1, len(self.ids)))
        for start in range(0, len(items), rows):
            yield self.scores(encode(items[start : start + rows]))

    def bands(self, slices: Iterable[np.ndarray], percent: float) -> Iterator[tuple]:
        """For each text the values of ``band_type``: its score range and the labels in its band."""
        for s in slices:
            low, high = _range(s)
            threshold = band_threshold(low, high, percent)
            text, topic = np.nonzero(s > threshold[:, None])
            score = s[text, topic]
            best, ends = _best_of_labels(len(s), text, score, topic, self.label_numbers[topic])
            topic = topic[best]
            yield from zip(
                np.sum(~np.isnan(s), axis=1), low, high, threshold, np.sum(s <= low[:, None] + 1e-9, axis=1),
                np.split(self.labels[topic], ends), np.split(score[best], ends), np.split(self.ids[topic], ends),
            )

    def label_counts(self, slices: Iterable[np.ndarray], percents: Sequence[float]) -> Iterator[tuple]:
        """For each text the number of labels in its band, and the threshold, at every percent."""
        by_label = np.argsort(self.label_numbers, kind="stable")
        starts = np.searchsorted(self.label_numbers[by_label], np.arange(self.n_labels))
        for s in slices:
            low, high = _range(s)
            best = np.fmax.reduceat(s[:, by_label], starts, axis=1)
            thresholds = np.stack([band_threshold(low, high, p) for p in percents], axis=1)
            counts = np.stack([np.sum(best > t[:, None], axis=1) for t in thresholds.T], axis=1)
            yield from zip(counts, thresholds)


class TopicFiles:
    """Topics in Parquet files on every executor, with the methods of ``Topics`` that need no full row of scores."""

    def __init__(self, files: Sequence[str], block_topics: int):
        self.files = files
        self.block_topics = block_topics

    @property
    def texts_at_once(self) -> int:
        return BLOCK_TEXTS

    def blocks(self) -> Iterator[Topics]:
        for name in self.files:
            with pq.ParquetFile(SparkFiles.get(name)) as file:
                for batch in file.iter_batches(self.block_topics):
                    yield Topics(pa.Table.from_batches([batch]))

    def scores(self, vectors: Sequence) -> Iterator[tuple[Topics, slice, np.ndarray]]:
        """The scores of all vectors in bounded pieces, each with its block of topics and its range of vectors."""
        for topics in self.blocks():
            start = 0
            for s in topics.slices(vectors, list):
                yield topics, slice(start, start + len(s)), s
                start += len(s)

    def ranges(self, vectors: Sequence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each vector the number of its scores, the least and the greatest."""
        n, low, high = np.zeros(len(vectors), np.int64), *np.full((2, len(vectors)), np.nan)
        for _, rows, s in self.scores(vectors):
            least, greatest = _range(s)
            n[rows] += np.sum(~np.isnan(s), axis=1)
            low[rows], high[rows] = np.fmin(low[rows], least), np.fmax(high[rows], greatest)
        return n, low, high

    def slices(self, items: Sequence, encode: Callable[[Sequence], Sequence]) -> Iterator[Sequence]:
        """The vectors of all items in order, as many at a time as go through the blocks together."""
        for start in range(0, len(items), BLOCK_TEXTS):
            yield encode(items[start : start + BLOCK_TEXTS])

    def bands(self, slices: Iterable[Sequence], percent: float) -> Iterator[tuple]:
        for vectors in slices:
            n, low, high = self.ranges(vectors)
            threshold, n_least = band_threshold(low, high, percent), np.zeros(len(vectors), np.int64)
            found = []
            for topics, rows, s in self.scores(vectors):
                n_least[rows] += np.sum(s <= low[rows, None] + 1e-9, axis=1)
                text, topic = np.nonzero(s > threshold[rows, None])
                found.append((text + rows.start, s[text, topic], topics.ids[topic], topics.labels[topic]))
            text, score, ids, labels = map(np.concatenate, zip(*found)) if found else np.empty((4, 0))
            numbers: dict = {}
            label_numbers = np.array([numbers.setdefault(x, len(numbers)) for x in labels], np.int64)
            best, ends = _best_of_labels(len(vectors), text, score, ids, label_numbers)
            yield from zip(n, low, high, threshold, n_least, *(np.split(x[best], ends) for x in (labels, score, ids)))

    def label_counts(self, slices: Iterable[Sequence], percents: Sequence[float]) -> Iterator[tuple]:
        for _, low, high, _, _, _, scores, _ in self.bands(slices, max(percents)):
            thresholds = np.array([band_threshold(low, high, p) for p in percents])
            yield np.sum(scores[:, None] > thresholds, axis=0), thresholds


def _best_of_labels(
    n_texts: int, text: np.ndarray, score: np.ndarray, topic: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Of scored topics, the best of each text's labels: their positions by text and rank, and where each text but the last ends.

    ``topic`` breaks ties; ``label`` numbers the labels.
    """
    best_first = np.lexsort((topic, -score, text))
    pairs = text[best_first] * (label.max(initial=0) + 1) + label[best_first]
    best = best_first[np.sort(np.unique(pairs, return_index=True)[1])]
    return best, np.searchsorted(text[best], np.arange(1, n_texts))


def _products(x: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """``x @ topics.T`` in float64. Every worker keeps the topics in their stored type and widens a part of them at a time."""
    out = np.empty((len(x), len(topics)))
    for start in range(0, len(topics), WIDENED_TOPICS):
        part = slice(start, start + WIDENED_TOPICS)
        out[:, part] = x @ topics[part].astype(np.float64).T
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _range(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.fmin.reduce(scores, axis=1, initial=np.nan), np.fmax.reduce(scores, axis=1, initial=np.nan)


def band_threshold(low, high, percent):
    """``high - (high - low) * percent / 100``, in that order of operations."""
    return high - (high - low) * percent / 100


@dataclass(frozen=True)
class TopicMatrix:
    """A broadcast taxonomy, the type of its labels, and whether its topics lie in files."""

    label_type: T.DataType
    broadcast: object
    in_files: bool = False

    def band_type(self) -> list[T.StructField]:
        return [
            T.StructField("n_scored", T.IntegerType()),
            T.StructField("min_score", T.DoubleType()),
            T.StructField("max_score", T.DoubleType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("n_least", T.IntegerType()),
            T.StructField("labels", T.ArrayType(self.label_type)),
            T.StructField("scores", T.ArrayType(T.DoubleType())),
            T.StructField("topic_ids", T.ArrayType(T.LongType())),
        ]

    def matches(self, band: str, prefix: str = "") -> Column:
        """The labels of a band column in rank order, as ``array<struct<label, score, topic_id>>``."""
        kind = f"array<struct<label: {self.label_type.simpleString()}, score: double, topic_id: bigint>>"
        parts = [F.col(f"{band}.{prefix}{name}") for name in ("labels", "scores", "topic_ids")]
        return F.coalesce(F.arrays_zip(*parts).cast(kind), F.array().cast(kind))


def topic_matrix(
    spark: SparkSession,
    topics: DataFrame,
    id_col: str = "topic_id",
    label_col: str = "label",
    vector_col: str = "vector",
    max_bytes: int = MAX_TAXONOMY_BYTES,
) -> TopicMatrix:
    """The topics, ready for the workers: broadcast up to ``max_bytes`` of vectors, beyond it in files read by blocks of that size."""
    n = F.greatest(F.size(vector_col), F.lit(1)).cast("long") * 8
    size, widest = topics.agg(F.sum(n), F.max(n)).first()
    table = topics.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    in_files = (size or 0) > max_bytes
    if in_files:
        held = _topic_files(table, math.ceil(size / max_bytes), max(1, max_bytes // widest))
    else:
        held = Topics(table.orderBy("id").toArrow())
    return TopicMatrix(topics.schema[label_col].dataType, spark.sparkContext.broadcast(held), in_files)


def _topic_files(table: DataFrame, n_files: int, block_topics: int) -> TopicFiles:
    """Write the topics to the shared folder, from where every executor fetches them once.

    Equal vectors lie in one file, side by side, so that they are scored together.
    """
    spark = table.sparkSession
    folder = runtime.run_folder(spark, "topic-vectors")
    table.repartition(n_files, "vector").sortWithinPartitions("vector", "id").write.parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return TopicFiles([file.rsplit("/", 1)[1] for file in files], block_topics)


def _frame(rows: Iterable[tuple], names: Sequence[str]) -> pd.DataFrame:
    columns = list(zip(*rows)) or [()] * len(names)
    return pd.DataFrame({name: pd.Series(list(values), dtype=object) for name, values in zip(names, columns)})


def _parts(batch: pd.Series, rows: int) -> Iterator[pd.Series]:
    """``batch`` in parts of ``rows``, so that the results of one part at a time are held."""
    return (batch.iloc[start : start + rows] for start in range(0, len(batch), rows))


def vector_bands(matrix: TopicMatrix, vector: str, percent: float) -> Column:
    """The band of a vector column, a struct of ``TopicMatrix.band_type``."""
    topics, fields = matrix.broadcast, matrix.band_type()
    names = [f.name for f in fields]

    @F.pandas_udf(T.StructType(fields))
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vectors in _parts(batch, topics.value.texts_at_once):
                yield _frame(topics.value.bands(topics.value.slices(list(vectors), list), percent), names)

    return bands(F.col(vector))


def _per_variant(
    topics: Broadcast, encoder: Encoder, fields: list[T.StructField], measure: Callable[[Callable], Iterable[tuple]],
    title: Column, content: Column,
) -> Column:
    """``fields`` for the title (``t_``), the content (``c_``) and both together (``tc_``), in one pass.

    Those of the content and of both are null where the content is ''. Spark copies an
    expression into the filters on its result, and would score every text once more there.
    It copies none that is marked as nondeterministic.
    """
    names = [f.name for f in fields]
    kind = T.StructType([T.StructField(p + f.name, f.dataType) for p in ("t_", "c_", "tc_") for f in fields])

    @F.pandas_udf(kind)
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        parts = (pair for batch in batches for pair in zip(*(_parts(texts, topics.value.texts_at_once) for texts in batch)))
        for titles, contents in parts:
            t, c = titles.fillna("").tolist(), contents.fillna("").tolist()
            filled = [i for i, text in enumerate(c) if text]
            frames = [_frame(measure(t, encoder.encode), names).add_prefix("t_")]
            for prefix, texts in (("c_", [c[i] for i in filled]), ("tc_", [t[i] + c[i] for i in filled])):
                rows = [(None,) * len(names)] * len(t)
                for i, values in zip(filled, measure(texts, encoder.encode)):
                    rows[i] = values
                frames.append(_frame(rows, names).add_prefix(prefix))
            yield pd.concat(frames, axis=1)

    return score.asNondeterministic()(title, content)


def variant_bands(matrix: TopicMatrix, encoder: Encoder, title: Column, content: Column, percent: float) -> Column:
    """The bands of an entry's title, content and both: ``band_type`` with the prefixes ``t_``, ``c_`` and ``tc_``."""
    topics = matrix.broadcast

    def measure(texts, encode):
        return topics.value.bands(topics.value.slices(texts, encode), percent)

    return _per_variant(topics, encoder, matrix.band_type(), measure, title, content)


def variant_label_counts(
    matrix: TopicMatrix, encoder: Encoder, title: Column, content: Column, percents: Sequence[float]
) -> Column:
    """As ``variant_bands``, with the arrays ``n_labels`` and ``thresholds`` over ``percents``."""
    topics = matrix.broadcast
    fields = [T.StructField("n_labels", T.ArrayType(T.IntegerType())), T.StructField("thresholds", T.ArrayType(T.DoubleType()))]

    def measure(texts, encode):
        return topics.value.label_counts(topics.value.slices(texts, encode), percents)

    return _per_variant(topics, encoder, fields, measure, title, content)


def pair_scores(texts: DataFrame, matrix: TopicMatrix, id_col: str, vector_col: str, percent: float) -> DataFrame:
    """Every text with every topic: score, rank among the text's scores (ties by topic id) and whether in band."""
    topics = matrix.broadcast
    kind = T.StructType([
        T.StructField("text_id", texts.schema[id_col].dataType), T.StructField("topic_id", T.LongType()),
        T.StructField("label", matrix.label_type), T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()), T.StructField("in_band", T.BooleanType()),
    ])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = topics.value
        for batch in batches:
            start = 0
            for s in held.slices(batch["vector"].tolist(), list):
                ids = batch["text_id"].iloc[start : start + len(s)]
                start += len(s)
                ranks = np.argsort(np.argsort(-s, axis=1, kind="stable"), axis=1) + 1
                yield pd.DataFrame({
                    "text_id": ids.repeat(len(held.ids)).array, "topic_id": np.tile(held.ids, len(s)),
                    "label": np.tile(held.labels, len(s)), "score": s.ravel(), "rank": ranks.ravel(),
                    "in_band": (s > band_threshold(*_range(s), percent)[:, None]).ravel(),
                })

    def score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = topics.value
        for batch in batches:
            vectors = batch["vector"].tolist()
            threshold = band_threshold(*held.ranges(vectors)[1:], percent)
            for block, rows, s in held.scores(vectors):
                some = batch.iloc[rows]
                yield pd.DataFrame({
                    "text_id": some["text_id"].repeat(len(block.ids)).array, "topic_id": np.tile(block.ids, len(s)),
                    "label": np.tile(block.labels, len(s)), "score": s.ravel(), "rank": 0,
                    "in_band": (s > threshold[rows, None]).ravel(), "row": some["row"].repeat(len(block.ids)).array,
                })

    vectors = texts.select(F.col(id_col).alias("text_id"), F.col(vector_col).alias("vector"))
    if not matrix.in_files:
        return vectors.mapInPandas(score, kind)
    # No worker sees all scores of a text, so Spark ranks them. Texts are told apart by row, as ids may repeat.
    numbered = vectors.withColumn("row", F.monotonically_increasing_id())
    scored = numbered.mapInPandas(score_blocks, T.StructType([*kind, T.StructField("row", T.LongType())]))
    ranked = Window.partitionBy("row").orderBy(F.desc_nulls_last("score"), "topic_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).drop("row")


# Reference SQL (DuckDB) for scoring the embeddings table: vectors with an id
# below 40 are topics named by their label, the others are texts.
_PAIRS = """
pairs AS (
  SELECT x.vec_id AS text_id, t.vec_id AS topic_id, t.label,
         CASE WHEN x.embedding IS NULL OR t.embedding IS NULL OR len(x.embedding) = 0
                   OR len(x.embedding) <> len(t.embedding) THEN NULL
              ELSE list_sum(list_transform(list_zip(x.embedding, t.embedding),
                                           lambda z: CAST(z[1] AS DOUBLE) * CAST(z[2] AS DOUBLE))) END AS dot,
         list_sum(list_transform(x.embedding, lambda v: CAST(v AS DOUBLE) * CAST(v AS DOUBLE))) AS aa,
         list_sum(list_transform(t.embedding, lambda v: CAST(v AS DOUBLE) * CAST(v AS DOUBLE))) AS bb
  FROM (SELECT * FROM embeddings WHERE vec_id >= 40) x CROSS JOIN (SELECT * FROM embeddings WHERE vec_id < 40) t),
scores AS (
  SELECT text_id, topic_id, label,
         CASE WHEN dot IS NULL OR aa = 0 OR bb = 0 THEN NULL ELSE dot / (sqrt(aa) * sqrt(bb)) END AS score
  FROM pairs)
"""

PAIR_SCORES_SQL = f"WITH {_PAIRS} SELECT text_id, topic_id, label, score FROM scores"

SCORE_BANDS_SQL = f"""
WITH {_PAIRS}
SELECT text_id, CAST(count(score) AS INTEGER) AS n_scored, min(score) AS min_score, max(score) AS max_score,
       max(score) - (max(score) - min(score)) * 10 / 100 AS threshold
FROM scores GROUP BY text_id
"""

RANKED_SCORES_SQL = f"""
WITH {_PAIRS},
bands AS (SELECT text_id, max(score) - (max(score) - min(score)) * 10 / 100 AS threshold FROM scores GROUP BY text_id)
SELECT s.text_id, s.topic_id, s.label, s.score,
       CAST(row_number() OVER (PARTITION BY s.text_id ORDER BY s.score DESC, s.topic_id) AS INTEGER) AS rank,
       s.score > b.threshold AS in_band
FROM scores s JOIN bands b USING (text_id) WHERE s.score IS NOT NULL
"""

EMBEDDED_MATCHES_SQL = f"""
WITH {_PAIRS},
bands AS (SELECT text_id, max(score) - (max(score) - min(score)) * 10 / 100 AS threshold FROM scores GROUP BY text_id),
best AS (
  SELECT s.text_id, s.label, max(s.score) AS score, arg_min(s.topic_id, (-s.score, s.topic_id)) AS topic_id
  FROM scores s JOIN bands b USING (text_id) WHERE s.score > b.threshold GROUP BY s.text_id, s.label)
SELECT text_id AS vec_id, label, score,
       CAST(row_number() OVER (PARTITION BY text_id ORDER BY score DESC, topic_id) AS INTEGER) AS rank
FROM best
"""
