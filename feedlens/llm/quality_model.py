"""A factorisation machine that scores how likely a text is of good quality.

Its inputs are a text's hashed words and measures of its structure. Besides a
weight, each input has a short vector; two inputs act together by the product of
their vectors. The sum over all pairs takes linear time, as half the squared sum
less the sum of squares.

The model is fitted on at most ``MOST_EXAMPLES`` labelled documents, chosen by a
hash of their ids. Null and empty texts are scored like any other, on their structure.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, slices

#: Labelled documents that the model is fitted on, at most.
MOST_EXAMPLES = 8_000

BUCKETS = 4096
FACTORS = 8
#: Texts turned into dense inputs at a time.
ROWS = 512

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#*$%&|<>", b"\n")


class _Buckets(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        bucket = self[word] = crc32(word) % BUCKETS
        return bucket


_buckets = _Buckets()


def features(text: bytes | None) -> np.ndarray:
    """Root shares of the text's words by hash bucket, then its structure: every value lies in 0 to 1."""
    text = text or b""
    words = text.lower().split()
    n = max(1, len(words))
    counts = np.bincount(np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words)), minlength=BUCKETS)
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    structure = [letters[list(group)].sum() / max(1, len(text)) for group in _GROUPS]
    structure += [np.count_nonzero(counts) / min(n, BUCKETS), min(1.0, len(text) / n / 20), min(1.0, np.log1p(n) / 12)]
    structure.append(counts.max() / n)
    return np.r_[np.sqrt(counts / n), np.sqrt(structure)].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(1) - (x**2) @ (self.factors**2).sum(1)
        return self.bias + x @ self.weights + pairs / 2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
    """Fit to labels ``y`` (0 or 1) by Adam, both labels weighing the same in all."""
    rng = np.random.default_rng(0)
    width = x.shape[1]
    model = FactorisationMachine(0.0, np.zeros(width, np.float32), rng.normal(0, 0.01, (width, FACTORS)).astype(np.float32))
    if not len(y):
        return model
    balance = np.where(y == 1, len(y) / max(1, 2 * (y == 1).sum()), len(y) / max(1, 2 * (y == 0).sum()))
    moments = [[0.0, 0.0] for _ in range(3)]
    step, size = 0, min(256, max(8, len(y) // 32))
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // size)):
            step += 1
            part = x[rows]
            error = (model.scores(part) - y[rows]) * balance[rows] / len(rows)
            pulled = part * error[:, None]
            slopes = (
                error.sum(),
                pulled.sum(0) + decay * model.weights,
                pulled.T @ (part @ model.factors) - (part * pulled).sum(0)[:, None] * model.factors + decay * model.factors,
            )
            moves = []
            for m, slope in zip(moments, slopes):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.999 * m[1] + 0.001 * slope**2
                moves.append(rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8))
            model.bias -= float(moves[0])
            model.weights = (model.weights - moves[1]).astype(np.float32)
            model.factors = (model.factors - moves[2]).astype(np.float32)
    return model


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in slices(batches, "text"):
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, np.stack([features(text) for text in part.column("text").to_pylist()])


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> FactorisationMachine:
    """Fit on the documents of ``labels`` (``doc_id, quality``); rows without a label or id are left out."""
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    )

    def sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            at = [np.flatnonzero(row).astype(np.int16) for row in x]
            yield pa.record_batch(
                {
                    "quality": part.column("quality"),
                    "at": pa.array([a.tobytes() for a in at], pa.binary()),
                    "x": pa.array([row[a].tobytes() for a, row in zip(at, x)], pa.binary()),
                }
            )

    # The chosen labels are few by their limit, so they go to the documents.
    examples = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id").drop("doc_id")
    rows = examples.select("text", "quality").mapInArrow(sparse, "quality int, at binary, x binary").toArrow().to_pylist()
    x = np.zeros((len(rows), BUCKETS + len(_GROUPS) + 4), np.float32)
    rows.sort(key=lambda row: (row["quality"], row["at"], row["x"]))  # in the same order on every run
    for i, row in enumerate(rows):
        x[i, np.frombuffer(row["at"], np.int16)] = np.frombuffer(row["x"], np.float32)
    return fit(x, np.array([row["quality"] for row in rows], np.float32))


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``(doc_id, score)`` for every document: 0 to 1, higher for better texts."""
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            scores = pa.array(fitted.value.scores(x).astype(np.float64))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": scores})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """True for one document in five; the model never learns from these."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a score of 0.3 or more predicts good quality."""
    docs = read_table(spark, base_dir, "documents")
    model = train(docs, read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_documents(docs, model).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
