"""Groups of documents whose sets of word shingles are nearly equal.

An exact set similarity join in five steps:

1. Shingles that only one document has are counted. A document with too many of
   them cannot be similar to any other and is done.
2. The others are reduced to one for each distinct set.
3. Their shingles are put in a global order, rarest first. Similar sets share one
   of their first few shingles in it.
4. Documents that do so meet in one task, whose prefix tree finds the similar ones.
   Gatherings beyond a size are dealt to several tasks, so that every two parts meet.
5. The links become connected components.

Shingles are compared by 64-bit hashes. Null and empty texts have no shingles and
are similar to nothing. Every row is numbered and is a document of its own, whatever
its id: repeated rows are copies of each other, also where they have no shingles,
and an id may be null or stand for several texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.prefix_tree import Groups, PrefixTree
from feedlens.llm.tables import read_table, saved, slices
from feedlens.plans.graph import component_edges

#: Shingles that one task counts or compares, about.
TASK_SHINGLES = 4_000_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``n_words`` words; a shorter text is one shingle."""
    words = text.lower().split() if text else []
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    k = min(n_words, len(words))
    if not k:
        return hashes
    mixed = sum(hashes[i : len(words) - k + 1 + i] * _FACTORS[i] for i in range(k)) + np.uint64(k)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _FACTORS[4]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _part_of(shingles: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hashes holds each shingle."""
    return ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _by_part(ids: list[int], sets: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """For every part, the documents with shingles in it, how many, and these by their lower halves."""
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    part = _part_of(shingles, parts)
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    known = np.array(ids, np.int64)
    rows = {"part": [], "ids": [], "counts": [], "shingles": []}
    for p in np.flatnonzero(np.diff(ends)):
        at = order[ends[p] : ends[p + 1]]
        docs, counts = np.unique(doc[at], return_counts=True)
        for name, value in (("ids", known[docs]), ("counts", counts), ("shingles", shingles[at].astype(np.uint32))):
            rows[name].append(value.tobytes())
        rows["part"].append(p)
    yield pa.record_batch({"part": pa.array(rows["part"], pa.int32()), **{k: pa.array(rows[k], pa.binary()) for k in list(rows)[1:]}})


_PARTS = "part int, ids binary, counts binary, shingles binary"


_BUCKETS = "bucket int, part int, ids binary, counts binary, found binary"


def _frequencies(table: pa.Table, buckets: int, singles: bool) -> pa.Table:
    """Of one part: in how many documents each shingle is, in one row for each bucket of documents.

    With ``singles``, only how many of a document's shingles no other document has.
    """
    joined = [b"".join(table.column(c).to_pylist()) for c in ("ids", "counts", "shingles")]
    ids, counts, shingles = (np.frombuffer(x, t) for x, t in zip(joined, (np.int64, np.int64, np.uint32)))
    order = np.argsort(shingles)
    ordered = shingles[order]
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    lengths = np.diff(heads, append=len(order))
    found = np.empty(len(order), np.uint32)
    found[order] = np.repeat(lengths, lengths)
    starts = np.cumsum(counts) - counts
    if singles:
        found = np.add.reduceat(found == 1, starts, dtype=np.uint32)
    bucket = ids % buckets
    rows = {"bucket": [], "ids": [], "counts": [], "found": []}
    for b in np.unique(bucket):
        mine = bucket == b
        values = found[mine if singles else np.repeat(mine, counts)]
        for name, value in (("ids", ids[mine]), ("counts", counts[mine]), ("found", values)):
            rows[name].append(value.tobytes())
        rows["bucket"].append(b)
    part = [table.column("part")[0].as_py()] * len(rows["bucket"])
    binary = {k: pa.array(rows[k], pa.binary()) for k in ("ids", "counts", "found")}
    return pa.table({"bucket": pa.array(rows["bucket"], pa.int32()), "part": pa.array(part, pa.int32()), **binary})


def _by_document(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Of one bucket: its documents in order, where each begins among the rows, and the rows' order, counts and values."""
    table = table.sort_by("part")
    joined = [b"".join(table.column(c).to_pylist()) for c in ("ids", "counts", "found")]
    ids, counts, found = (np.frombuffer(x, t) for x, t in zip(joined, (np.int64, np.int64, np.uint32)))
    order = np.argsort(ids, kind="stable")
    docs, first = np.unique(ids[order], return_index=True)
    return docs, first, order, counts, found


def _sum_singles(table: pa.Table) -> pa.Table:
    docs, first, order, counts, found = _by_document(table)
    sums = [np.add.reduceat(x[order].astype(np.int64), first) for x in (counts, found)]
    return pa.table({"doc_id": docs, "n": sums[0], "n_single": sums[1]})


def _join_found(table: pa.Table) -> pa.Table:
    docs, first, order, counts, found = _by_document(table)
    pieces = np.split(found, np.cumsum(counts)[:-1])
    joined = [b"".join(pieces[i].tobytes() for i in rows) for rows in np.split(order, first[1:])]
    return pa.table({"doc_id": docs, "found": pa.array(joined, pa.binary())})


def _counted(dealt: DataFrame, buckets: int, singles: bool) -> DataFrame:
    """For every document of ``dealt``, ``n, n_single``, or ``found`` with the frequency of each of its shingles in order."""
    found = dealt.groupBy("part").applyInArrow(lambda table: _frequencies(table, buckets, singles), _BUCKETS)
    if singles:
        return found.groupBy("bucket").applyInArrow(_sum_singles, "doc_id long, n long, n_single long")
    return found.groupBy("bucket").applyInArrow(_join_found, "doc_id long, found binary")


def _least_shared(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any similar one."""
    return -(-n * percent // 100)


def _in_global_order(sets: DataFrame, parts: int, percent: int) -> DataFrame:
    """``(doc_id, n, shingles, found, first)``: sets in order of frequency, and their first shared shingles.

    ``found`` has each shingle's frequency. Shingles that only one set has are left out of ``first``.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            yield from _by_part(batch.column("doc_id").to_pylist(), sets, parts)

    def order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            rows = {"n": [], "shingles": [], "found": [], "first": []}
            for shingles, found in zip(batch.column("shingles").to_pylist(), batch.column("found").to_pylist()):
                shingles, found = np.frombuffer(shingles, np.uint64), np.frombuffer(found, np.uint32)
                by = np.lexsort((shingles, found))
                shingles, found, n = shingles[by], found[by], len(by)
                first = slice(int(np.searchsorted(found, 2)), n - _least_shared(n, percent) + 1)
                for name, value in zip(rows, (n, shingles.tobytes(), found.tobytes(), shingles[first].astype(np.int64))):
                    rows[name].append(value)
            types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), **{k: pa.array(v, t) for (k, v), t in zip(rows.items(), types)}}
            )

    found = _counted(sets.select("doc_id", "shingles").mapInArrow(deal, _PARTS), parts, singles=False)
    schema = "doc_id long, n long, shingles binary, found binary, first array<long>"
    return sets.select("doc_id", "shingles").join(found, "doc_id").mapInArrow(order, schema)


def _links(ordered: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: enough links between similar sets of ``ordered`` to connect each of their components."""
    first = ordered.select("doc_id", "n", F.explode("first").alias("shingle"))
    # All documents with a shingle among their first ones gather at the smallest of them.
    hosts = first.groupBy("shingle").agg(F.min("doc_id").alias("host"), F.count("*").alias("guests")).where("guests > 1")
    gathered = saved(first.join(hosts, "shingle").select("host", "doc_id", "n").distinct(), "gathered")
    sizes = gathered.groupBy("host").agg(F.ceil(F.sum("n") / (TASK_SHINGLES // 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = gathered.join(sizes, "host").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tasks = met.select("doc_id", "host", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("doc_id").to_pylist(), np.int64)
        by = np.argsort(ids)
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        distinct, at, ranks = np.unique(np.concatenate(sets), return_index=True, return_inverse=True)
        found = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("found").to_pylist()])[at]
        place = np.empty(len(distinct), np.int64)
        place[np.lexsort((distinct, found))] = np.arange(len(distinct))
        members = np.split(place[ranks], np.cumsum([len(s) for s in sets])[:-1])
        tree, groups = PrefixTree(len(distinct), percent), Groups(len(ids))
        for number, i in enumerate(by):
            tree.search(members[i], groups, number)
            tree.add(number, members[i])
        own = np.array([groups.of(i) for i in range(len(ids))])
        joined = np.flatnonzero(own != np.arange(len(ids)))
        return pa.table({"a": ids[by][joined], "b": ids[by][own[joined]]})

    sets = ordered.select("doc_id", "shingles", "found")
    return tasks.join(sets, "doc_id").groupBy("host", "x", "y").applyInArrow(compare, "a long, b long")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row. They are saved, as a second run could number them otherwise."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _sizes_and_groups(texts: DataFrame, n_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """For ``texts (doc_id, text)`` with unique ids: ``(doc_id, n, n_single)`` and the ``(node, component)`` of similar ones."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil((size + 1) / 6 / TASK_SHINGLES)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingle_set(t, n_words) for t in batch.column("text").to_pylist()]
            yield from _by_part(batch.column("doc_id").to_pylist(), sets, parts)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingle_set(t, n_words).tobytes() for t in batch.column("text").to_pylist()]
            digests = [xxhash.xxh3_128_digest(s) for s in sets]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "digest": digests, "shingles": pa.array(sets, pa.binary())})

    sizes = saved(_counted(texts.mapInArrow(deal, _PARTS), parts, singles=True), "shingle-counts")

    open_ids = sizes.where(100 * (F.col("n") - F.col("n_single")) >= percent * F.col("n")).select("doc_id")
    sets = saved(
        texts.join(open_ids.hint("shuffle_hash"), "doc_id").mapInArrow(gather, "doc_id long, digest binary, shingles binary"),
        "shingle-sets",
    )
    copies = sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    kept = sets.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    ordered = saved(_in_global_order(kept, parts, percent), "ordered-sets")
    same = sets.select("doc_id", "digest").join(copies, "digest").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    return sizes, component_edges(_links(ordered, percent).unionByName(same))


def _placed(rows: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``(_row, doc_id, n_shingles, first)`` of numbered rows; ``first`` has the ``doc_id`` and ``_row`` that lead the group.

    That is the row of the smallest id; rows without one come last.
    """
    texts = rows.select(F.col("_row").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sizes, grouped = _sizes_and_groups(texts, n_words, percent)
    # Rows without shingles are in no group; those of one id are repeats.
    repeats = F.col("n").isNull() & F.col("doc_id").isNotNull()
    members = (
        rows.select("_row", F.col("doc_id").cast("long").alias("doc_id"))
        .join(sizes.select(F.col("doc_id").alias("_row"), "n"), "_row", "left")
        .join(grouped.withColumnRenamed("node", "_row"), "_row", "left")
        .select(
            "_row",
            "doc_id",
            F.coalesce("n", F.lit(0)).alias("n_shingles"),
            F.when(repeats, -1).otherwise(F.coalesce("component", "_row")).alias("component"),
            F.when(repeats, F.col("doc_id")).otherwise(0).alias("repeated_id"),
        )
    )
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    firsts = members.groupBy("component", "repeated_id").agg(least.alias("first"))
    return members.join(firsts, ["component", "repeated_id"]).select("_row", "doc_id", "n_shingles", "first")


def similar_documents(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the size of each document's shingle set, and its group.

    Two documents link when their sets share at least ``percent`` of their union;
    a group is all that links reach, known by its smallest ``doc_id``, or null if
    none of its documents has one.
    """
    placed = _placed(_numbered(docs.select("doc_id", "text")), n_words, percent)
    return placed.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def distinct_documents(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of similar ones, that of the smallest id, with all its columns."""
    rows = _numbered(docs)
    repeated = _placed(rows, n_words, percent).where("_row != first._row").select("_row")
    return rows.join(repeated.hint("shuffle_hash"), "_row", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share at least 85% of their four-word shingles."""
    return similar_documents(read_table(spark, base_dir, "documents"), n_words=4, percent=85)
