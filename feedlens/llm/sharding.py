"""Cutting a corpus into shards of equal bytes by a histogram sort.

Documents are ordered by a hash of their text, then of their id, so equal texts
stay side by side. Splitters are found by counting, over all partitions, the
exact bytes below candidate boundaries, and refining the candidates around each
target until the nearest boundary is close enough. Only then are rows exchanged, once.

Null and empty texts count ``OVERHEAD`` bytes. Repeated rows are all placed.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, saved

#: Bytes that a stored document takes besides its text.
OVERHEAD = 8

#: Bits of the key that the candidate boundaries of each round resolve. The first 64 are the text's, the rest the document's.
DEPTHS = (12, 20, 28, 64, 72, 80, 88, 96, 128)


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of a row's key, as a string that sorts like the key."""
    text = F.lpad(F.hex("text_key"), 16, "0")
    doc = F.lpad(F.hex("doc_key"), 16, "0")
    return F.substring(F.concat(text, doc) if depth > 64 else text, 1, depth // 4)


def _keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` beside each row's ``text_key``, ``doc_key`` and ``size``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        *columns,
        F.xxhash64(text).alias("text_key"),
        F.xxhash64("doc_id").alias("doc_key"),
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
    )


def find_splitters(keyed: DataFrame, n_ranges: int, tolerance: float = 0.02) -> list[str]:
    """Key prefixes that cut ``keyed`` into ``n_ranges`` ranges of nearly equal bytes.

    ``keyed`` has ``text_key, doc_key, size``. A range starts at the first key
    that is not below its prefix. A boundary is settled once it lies within
    ``tolerance`` of a range's bytes from its target, so it enters a group of
    equal texts only where the group is larger than that. The driver receives
    one sum per candidate boundary.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    targets = [total * i / n_ranges for i in range(1, n_ranges)]
    allowed = tolerance * total / n_ranges
    settled: dict[int, str] = {}
    unsettled = {"": (0, range(len(targets)))}  # by prefix: the bytes below it, and the targets inside
    for parent, depth in zip((0, *DEPTHS), DEPTHS):
        rows = keyed.filter(_prefix(parent).isin(list(unsettled))) if parent else keyed
        cells: dict[str, list[tuple[str, int]]] = {}
        for cell, size in rows.groupBy(_prefix(depth).alias("cell")).agg(F.sum("size")).collect():
            cells.setdefault(cell[: parent // 4], []).append((cell, size))
        deeper: dict[str, tuple[int, list[int]]] = {}
        for prefix, (below, inside) in unsettled.items():
            found = sorted(cells[prefix])
            edges = list(accumulate((size for _, size in found), initial=below))
            for t in inside:
                k = min(bisect_right(edges, targets[t]), len(found)) - 1
                cell, low, high = found[k][0], targets[t] - edges[k], edges[k + 1] - targets[t]
                if min(low, high) <= allowed or depth == DEPTHS[-1]:
                    # "~" sorts after every hexadecimal digit, so it cuts behind the cell.
                    settled[t] = cell if low <= high else cell + "~"
                else:
                    deeper.setdefault(cell, (edges[k], []))[1].append(t)
        unsettled = deeper
        if not unsettled:
            break
    return [settled[t] for t in sorted(settled)]


def _place(keyed: DataFrame, splitters: list[str], per_shard: int, counted: DataFrame | None = None) -> DataFrame:
    """``keyed`` with ``shard`` and ``slot``; ``counted`` holds the same keys, if that is cheaper to count."""
    bounds = F.array(*[F.lit(s) for s in splitters]).cast("array<string>")

    def ranged(df: DataFrame) -> DataFrame:
        return df.withColumn("key", _prefix(128)).withColumn(
            "range", F.size(F.filter(bounds, lambda bound: bound <= F.col("key")))
        )

    before = {}
    rows = dict(ranged(counted or keyed).groupBy("range").count().collect())
    for r in range(len(splitters) + 1):
        before[r] = before[r - 1] + rows.get(r - 1, 0) if r % per_shard else 0
    starts = F.array(*[F.lit(n).cast("long") for n in before.values()])
    in_range = Window.partitionBy("range").orderBy("key")
    return ranged(keyed).withColumns(
        {
            "shard": F.floor(F.col("range") / per_shard).cast("int"),
            "slot": (F.get(starts, F.col("range")) + F.row_number().over(in_range) - 1).cast("long"),
        }
    )


def shard_documents(docs: DataFrame, n_shards: int = 24, ranges_per_shard: int = 8) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: shards of nearly equal bytes, slots gapless from 0.

    ``docs`` needs ``doc_id`` and ``text``; its own columns named ``shard`` or
    ``slot`` are replaced. Each shard is sorted as ``ranges_per_shard`` separate
    ranges; raise that number as shards grow, since one task sorts one range.
    An empty table gives no rows.
    """
    keys = saved(_keyed(docs), "shard-keys")
    splitters = find_splitters(keys, n_shards * ranges_per_shard)
    row = F.struct(*[c for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row")
    return _place(_keyed(docs, row), splitters, ranges_per_shard, keys).select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes: the manifest, without texts."""
    docs = read_table(spark, base_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    keys = saved(_keyed(docs, F.col("doc_id"), checksum), "shard-keys")
    return _place(keys, find_splitters(keys, 24 * 8), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
