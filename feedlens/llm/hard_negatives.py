"""Hard negatives: for an anchor and each of its nearest texts of the same label, texts of other labels that score almost as high.

Scores are inner products, found without comparing every two vectors. Vectors lie in
buckets of nearly equal length. To reach a score with an anchor, a vector of a bucket
must point in nearly the anchor's direction, which gives a range for each of its
coordinates. The anchor's largest coordinates are looked up in sorted lists of the
bucket; only vectors inside all these ranges are multiplied out. The score to reach
rises as better vectors are found.

A first pass over all buckets finds the positives, a second one the negatives that
their scores ask for. Anchors meet the buckets in blocks.

Rows take no part if their id, label or vector is null, or a component is null or not
finite. A shorter vector counts as if zeros followed. Scores are exact while they stay
below 2**53. Rows with one id are never partners of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, saved

#: Vectors in one bucket, and anchors in one block.
BUCKET_ROWS = 4096
BLOCK_ANCHORS = 2048
#: Coordinates of an anchor that are looked up.
FOCUS = 3

_PACKED = "number long, ids binary, labels binary, vectors binary, asked array<array<long>>"


class Bucket:
    """Vectors of nearly equal length, with the order of each coordinate's values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.longest = float(lengths.max(initial=0))
        self.directions = np.divide(vectors, lengths[:, None], out=np.zeros_like(vectors), where=lengths[:, None] > 0)
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchors: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray | None]]:
        """For each anchor the rows that may reach its score, None for all; anchors that none can reach are left out."""
        lengths = np.sqrt(np.einsum("ij,ij->i", anchors, anchors))
        with np.errstate(divide="ignore", invalid="ignore"):
            # The cosine to reach; a little less, so that rounding loses no row.
            least = np.where(scores > 0, scores / (lengths * self.longest), -1.0) - 1e-9
        directions = np.divide(anchors, lengths[:, None], out=np.zeros_like(anchors), where=lengths[:, None] > 0)
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        for i in np.flatnonzero(~(least > 1)).tolist():
            if not least[i] > 0:
                yield i, None
                continue
            ranges = [feasible_range(float(directions[i, f]), float(least[i])) for f in focus[i]]
            ends = [np.searchsorted(self.sorted[:, f], (low, high + 1e-9)) for f, (low, high) in zip(focus[i], ranges)]
            shortest = min(range(len(ends)), key=lambda j: ends[j][1] - ends[j][0])
            begin, end = ends[shortest]
            if 4 * (end - begin) > len(self.ids):
                yield i, None
                continue
            rows = self.order[begin:end, focus[i][shortest]]
            for j, (low, high) in enumerate(ranges):
                if j != shortest:
                    values = self.directions[rows, focus[i][j]]
                    rows = rows[(values >= low) & (values <= high + 1e-9)]
            if len(rows):
                yield i, rows


def feasible_range(x: float, cosine: float) -> tuple[float, float]:
    """The values of a coordinate in directions within ``cosine`` (above 0) of one whose coordinate is ``x``."""
    spread = np.sqrt(max(0.0, (1 - cosine * cosine) * (1 - x * x)))
    low = -1.0 if -x >= cosine else x * cosine - spread
    high = 1.0 if x >= cosine else x * cosine + spread
    return low - 1e-9, high


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, best first, equal ones by id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class Best:
    """The best rows found so far of one search: scores and ids, best first, within a range of scores."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def reach(self) -> float:
        """The least score that a further row needs."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.reach()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            first = _first(scores, ids, self.k)
            self.scores, self.ids = scores[first], ids[first]


def search(bucket: Bucket, anchors: tuple[np.ndarray, ...], same_label: bool, searches: list[list[Best]]) -> None:
    """Add the rows of ``bucket`` to the searches of each anchor, among the rows of its label or of all others."""
    ids, labels, vectors = anchors
    reach = np.array([min((b.reach() for b in s), default=np.inf) for s in searches])
    whole, found = [], []
    for i, rows in bucket.candidates(vectors, reach):
        if rows is None:
            whole.append(i)
        else:
            found.append((i, rows, bucket.vectors[rows] @ vectors[i]))
    products = vectors[whole] @ bucket.vectors.T
    every = np.arange(len(bucket.ids))
    for i, rows, scores in [*found, *((i, every, s) for i, s in zip(whole, products))]:
        partner = ((bucket.labels[rows] == labels[i]) == same_label) & (bucket.ids[rows] != ids[i]) & (scores >= reach[i])
        scores, others = scores[partner], bucket.ids[rows[partner]]
        for best in searches[i]:
            best.add(scores, others)


def _packed(rows: DataFrame, size: int, name: str, dims: int) -> DataFrame:
    """``rows (id, label, vector, asked)`` in packs of at most ``size``, in their order, each with a number of its own."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = np.zeros((part.num_rows, dims))
                for row, vector in zip(vectors, part.column("vector").to_pylist()):
                    row[: len(vector)] = vector
                columns = [part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "label")]
                yield pa.record_batch({
                    "number": pa.array([next(numbers)]),
                    **{k: pa.array([v.tobytes()], pa.binary()) for k, v in zip(("ids", "labels", "vectors"), (*columns, vectors))},
                    "asked": pa.array([part.column("asked").to_pylist()], pa.list_(pa.list_(pa.int64()))),
                })

    return saved(rows.mapInArrow(pack, _PACKED), name)


def _unpacked(row: dict, prefix: str, dims: int) -> tuple[np.ndarray, ...]:
    ids, labels = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels"))
    return ids, labels, np.frombuffer(row[prefix + "vectors"], np.float64).reshape(-1, dims)


def _meetings(blocks: DataFrame, buckets: DataFrame) -> DataFrame:
    """Every block of anchors with every bucket of vectors, one row for each two, dealt by bucket."""
    deals = max(1, buckets.count())
    dealt = buckets.withColumn("deal", F.pmod(F.xxhash64("number"), F.lit(deals)))
    everywhere = blocks.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1)))).withColumn("deal", F.col("deal").cast("long"))
    named = everywhere.select("deal", *[F.col(c).alias(f"anchor_{c}") for c in blocks.columns])
    # A task ends with one block before it begins the next.
    return dealt.join(named.hint("shuffle_hash"), "deal").drop("deal", "asked").sortWithinPartitions("anchor_number")


def _searched(
    meetings: DataFrame, dims: int, same_label: bool, searches: Callable[[list], list[list[Best]]]
) -> DataFrame:
    """``(anchor_id, place, partner_id, score)``: what each task finds.

    ``searches`` gives those of each anchor for the column ``asked``; ``place`` is the number of the search.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        for _, meetings in groupby(rows, lambda row: row["anchor_number"]):
            found = None
            for row in meetings:
                anchors = _unpacked(row, "anchor_", dims)
                found = searches(row["anchor_asked"]) if found is None else found
                search(Bucket(*_unpacked(row, "", dims)), anchors, same_label, found)
            parts = [(anchors[0][i], place, b) for i, s in enumerate(found) for place, b in enumerate(s) if len(b.ids)]
            if parts:
                repeats = [len(b.ids) for _, _, b in parts]
                yield pa.record_batch({
                    "anchor_id": np.repeat(np.array([p[0] for p in parts]), repeats),
                    "place": np.repeat(np.array([p[1] for p in parts], np.int32), repeats),
                    "partner_id": np.concatenate([b.ids for _, _, b in parts]),
                    "score": np.concatenate([b.scores for _, _, b in parts]).astype(np.int64),
                })

    return meetings.mapInArrow(run, "anchor_id long, place int, partner_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` of ``vectors (id, label, vector)``.

    ``vector`` has whole numbers and ``is_anchor`` is a condition on ``id``. Each
    anchor's ``positives`` best rows of its own label get the ``negatives`` best rows of
    other labels that score ``least`` to ``most`` percent of them. Higher scores come
    first, equal ones by id.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.where(usable & finite)
    dims = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Longest first; equal lengths are spread over several tasks.
    order = [(-length).alias("length"), F.xxhash64("id").alias("spread")]
    by_length = rows.select("*", F.lit(None).cast("array<long>").alias("asked"), *order)
    by_length = by_length.repartitionByRange("length", "spread").sortWithinPartitions("length", "spread")
    buckets = _packed(by_length.drop("length", "spread"), BUCKET_ROWS, "vector-buckets", dims)

    anchors = rows.where(is_anchor)
    blocks = _packed(anchors.withColumn("asked", F.lit(None).cast("array<long>")), BLOCK_ANCHORS, "anchor-blocks", dims)
    near = _searched(_meetings(blocks, buckets), dims, True, lambda asked: [[Best(positives)] for _ in asked])
    chosen = saved(_ranked(near, positives).select("anchor_id", "rank", "partner_id", "score"), "positives")

    def in_range(asked: list) -> list[list[Best]]:
        """One search for each positive, for negatives in its range of scores."""
        return [[Best(negatives, -(-least * p // 100), most * p // 100) for p in scores] for scores in asked]

    scores = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    asking = anchors.join(scores.select(F.col("anchor_id").alias("id"), F.col("p.score").alias("asked")), "id")
    blocks = _packed(asking, BLOCK_ANCHORS, "asking-blocks", dims)
    far = _ranked(_searched(_meetings(blocks, buckets), dims, False, in_range), negatives)
    return (
        far.withColumnRenamed("rank", "order")
        .join(chosen.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("partner_id").alias("positive_id"),
                            F.col("score").alias("positive_score")), ["anchor_id", "place"])
        .select("anchor_id", "positive_id", F.col("order").alias("rank"), F.col("partner_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"))
    )


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every 50th embedding.

    Components are rounded down to 256ths. Every seventh row first moves to the next
    of ten labels, so that some near texts have another label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    parts = F.transform("embedding", lambda x: 256 * x.cast("double"))
    # Rounded as doubles: floor() gives longs, which hold no infinite value.
    whole = F.transform(parts, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x))
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector")
    )
    return hard_negatives(vectors, F.col("id") % 50 == 0)
