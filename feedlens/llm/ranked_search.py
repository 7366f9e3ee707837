"""Ranked lexical search: the documents that match each query text best.

The documents are indexed in shards, each an inverted file of the query terms in
it. A shard answers a query term by term, rarest first, and adds up the scores of
the documents it meets. Once all terms still to come cannot lift a new document to
the k-th best score, no more documents are taken up; those already there are still
scored exactly. Every task passes on its k best documents for each query alone.

Terms are ``0-9``, ``a-z`` and everything beyond ASCII, with ``A-Z`` in lower case.
Null and empty texts have none: they match nothing, as documents and as queries.
Every row is a document or a query of its own, whatever its id. Equal scores rank
by document id, rows without an id last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.decontaminate import words_of
from feedlens.llm.tables import read_table, saved, slices

#: Query words that are searched at once. More queries are searched in blocks of this size.
BLOCK_WORDS = 1_000_000

_SHARDS = "doc_ids array<long>, sizes binary, terms binary, starts binary, docs binary, counts binary"


def query_blocks(queries: DataFrame, id_column: str, most_words: int = BLOCK_WORDS) -> Iterator[list[tuple]]:
    """The rows of ``queries`` as ``(id, distinct terms)``, in blocks of about ``most_words`` words."""
    block, held = [], 0
    for key, text in queries.select(F.col(id_column), F.col("text").cast("binary")).toLocalIterator():
        block.append((key, sorted(set(words_of(bytes(text or b""))))))
        held += len(block[-1][1])
        if held >= most_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def _inverted(texts: list[bytes | None], numbers: dict[bytes, int]) -> dict[str, bytes]:
    """The inverted file of a shard: for each query term in it, where its documents and their counts begin."""
    sizes, terms, docs, counts = [], [], [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        sizes.append(len(words))
        found = [(numbers[w], n) for w, n in Counter(words).items() if w in numbers]
        terms += [t for t, _ in found]
        counts += [n for _, n in found]
        docs += [i] * len(found)
    term = np.array(terms, np.int32)
    order = np.argsort(term, kind="stable")
    distinct, starts = np.unique(term[order], return_index=True)
    return {
        "sizes": np.array(sizes, np.int64).tobytes(),
        "terms": distinct.tobytes(),
        "starts": np.append(starts, len(term)).astype(np.int64).tobytes(),
        "docs": np.array(docs, np.int32)[order].tobytes(),
        "counts": np.array(counts, np.int64)[order].tobytes(),
    }


def best_documents(
    terms: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can be among the ``k`` best, and their whole scores.

    ``terms`` has each term's number of documents anywhere, its documents here and
    what it adds to their scores. Documents below ``least`` may be missing.
    """
    terms = sorted((t for t in terms if len(t[1])), key=lambda t: t[0])
    remaining = np.cumsum([int(added.max()) for _, _, added in terms][::-1])[::-1].tolist()
    scores = np.zeros(n_docs, np.int64)
    growing, bound = True, least
    for (_, docs, added), most in zip(terms, remaining):
        if growing and most < max(bound, int(scores.max(initial=0))):
            if n_docs > k:
                bound = max(bound, int(np.partition(scores, n_docs - k)[n_docs - k]))
            growing = most >= bound
        if not growing:
            held = scores[docs] > 0
            docs, added = docs[held], added[held]
        scores[docs] += added
    found = np.flatnonzero(scores >= max(1, least))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found, scores[found]


def _search(shards: DataFrame, block: list[tuple], numbers: dict[bytes, int], k: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of every task for each query of ``block``."""
    totals = shards.select("n_docs", "n_words").agg(F.sum("n_docs"), F.sum("n_words")).first()
    n, words = totals[0] or 0, totals[1] or 0
    frequency = np.zeros(len(numbers), np.int64)
    # At most one row for each term of the block.
    for term, df in shards.select(F.inline("frequencies")).groupBy("term").agg(F.sum("df")).collect():
        frequency[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    asked = [[numbers[t] for t in terms] for _, terms in block]
    known = shards.sparkSession.sparkContext.broadcast((asked, frequency, weight))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, frequency, weight = known.value
        none = np.zeros(0, np.int64)
        # Of each query so far: scores, whether the id is missing, ids.
        best = [(none, none, none)] * len(asked)
        for batch in batches:
            for row in batch.to_pylist():
                sizes, starts, counts = (np.frombuffer(row[c], np.int64) for c in ("sizes", "starts", "counts"))
                terms, docs = (np.frombuffer(row[c], np.int32) for c in ("terms", "docs"))
                missing = np.array([i is None for i in row["doc_ids"]], np.int64)
                ids = np.array([i or 0 for i in row["doc_ids"]], np.int64)
                norm = 100 - 50 + 50 * sizes * n // max(words, 1)
                added = np.repeat(weight[terms], np.diff(starts)) * (1_000_000_000 * counts // (1000 * counts + 20 * norm[docs]))
                at = {t: slice(a, b) for t, a, b in zip(terms.tolist(), starts.tolist(), starts[1:].tolist())}
                for q, wanted in enumerate(asked):
                    held = best[q]
                    least = int(held[0][-1]) if len(held[0]) == k else 0
                    here = [(int(frequency[t]), docs[at[t]], added[at[t]]) for t in wanted if t in at]
                    found, scores = best_documents(here, len(ids), k, least)
                    if len(found):
                        s, m, i = (np.concatenate(x) for x in zip(held, (scores, missing[found], ids[found])))
                        first = np.lexsort((i, m, -s))[:k]
                        best[q] = s[first], m[first], i[first]
        for q, (s, m, i) in enumerate(best):
            if len(s):
                yield pa.record_batch({
                    "query": pa.array(np.full(len(s), q, np.int32)), "doc_id": pa.array(i, mask=m > 0), "score": pa.array(s),
                })

    columns = [c.split()[0] for c in _SHARDS.split(", ")]
    return shards.select(*columns).mapInArrow(search, "query int, doc_id long, score long")


def _indexed(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The documents in shards, with the number of documents for each term that ``numbers`` knows."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = _inverted(batch.column("text").to_pylist(), known.value)
            sizes = np.frombuffer(columns["sizes"], np.int64)
            terms, starts = np.frombuffer(columns["terms"], np.int32), np.frombuffer(columns["starts"], np.int64)
            per_term = pa.StructArray.from_arrays([pa.array(terms), pa.array(np.diff(starts))], ["term", "df"])
            yield pa.record_batch({
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                **{name: pa.array([value], pa.binary()) for name, value in columns.items()},
                "n_docs": pa.array([int(np.sum(sizes > 0))]), "n_words": pa.array([int(sizes.sum())]),
                "frequencies": pa.ListArray.from_arrays([0, len(terms)], per_term),
            })

    schema = _SHARDS + ", n_docs long, n_words long, frequencies array<struct<term: int, df: long>>"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return saved(texts.mapInArrow(index, schema), "search-index")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id") -> DataFrame:
    """``(<id_column>, rank, doc_id, score)``: the ``k`` best documents of each query with a score above 0.

    A document gains from each distinct query term it holds: more from rare terms,
    and from terms that are frequent in it for its length. Scores are whole numbers.
    """
    spark = docs.sparkSession
    kind = queries.schema[id_column].dataType
    parts = []
    for block in query_blocks(queries, id_column):
        numbers: dict[bytes, int] = {}
        for _, terms in block:
            for term in terms:
                numbers.setdefault(term, len(numbers))
        found = _search(_indexed(docs, numbers), block, numbers, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        keys = spark.createDataFrame([(q, key) for q, (key, _) in enumerate(block)], f"query int, key {kind.simpleString()}")
        parts.append(ranked.join(F.broadcast(keys), "query").select(F.col("key").alias(id_column), "rank", "doc_id", "score"))
    if not parts:
        schema = f"{id_column} {kind.simpleString()}, rank int, doc_id long, score long"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
