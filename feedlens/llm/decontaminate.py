"""Finding benchmark passages in training documents.

Each task builds an FM-index over its documents, a shard at a time, searches all
benchmark phrases in it backwards, locates their occurrences and merges these
into spans of words. An occurrence lies wholly inside a stretch of words that
phrases use, so only stretches as long as the shortest phrase enter the index.

Words are ``0-9``, ``a-z`` and everything beyond ASCII, with ``A-Z`` in lower
case. A phrase is 10 consecutive words of a benchmark item, or the whole of a
shorter one. Null and empty texts have no words. Items without an id are searched
like all others, and only left out of the lists of items.

A benchmark is searched in blocks, one after the other, so a worker never holds more
than one. Nearly all benchmarks are one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.phrase_index import PhraseIndex
from feedlens.llm.tables import read_table, saved, slices

PHRASE_WORDS = 10

#: Benchmark words that are searched at once. A larger benchmark is searched in blocks of this size.
BLOCK_WORDS = 2_000_000

#: Lower case for A-Z, and a blank for every ASCII character that is not a letter or digit.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

SCHEMA = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,"
    " spans array<struct<first: int, last: int>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class Phrases:
    """The distinct phrases of some benchmark items, as rows of word ids, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.ids: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
                holders.setdefault(tuple(words[i : i + PHRASE_WORDS]), set()).update([] if item is None else [item])
        self.lengths = np.array([len(p) for p in holders], np.int64)
        self.rows = np.array([(0,) * (PHRASE_WORDS - len(p)) + p for p in holders], np.int64).reshape(-1, PHRASE_WORDS)
        self.items = [sorted(x) for x in holders.values()]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The items of ``benchmark`` as phrases, in blocks of about ``BLOCK_WORDS`` words."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    block, held = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text or b"")))
        held += len(block[-1][1]) // 5
        if held >= BLOCK_WORDS:
            yield Phrases(block)
            block, held = [], 0
    yield Phrases(block)  # also where the benchmark is empty


def occurrences(texts: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases occur in ``texts`` laid end to end: the first word of each occurrence, and the phrase."""
    ids = [np.fromiter(map(phrases.ids.get, words, repeat(0)), np.int32, len(words)) for words in texts]
    none = np.zeros(1, np.int32)
    laid = np.concatenate([x for words in ids for x in (words, none)] or [none])
    edges = np.flatnonzero(np.diff(laid > 0, prepend=False))  # in turns, where a stretch begins and its end mark
    long_enough = edges[1::2] - edges[::2] >= phrases.lengths.min(initial=PHRASE_WORDS)
    begin, end = edges[::2][long_enough], edges[1::2][long_enough] + 1
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = end - begin
    kept = np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
    index = PhraseIndex(laid[kept])
    low, high = index.search(phrases.rows)
    n = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(n)), n)
    rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[phrase]
    return kept[index.locate(rows)], phrase


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _search(batch: pa.RecordBatch, phrases: Phrases) -> tuple[list[int], list[list[dict[str, int]]], list[list[str]]]:
    """Each document's number of words, its merged spans of hit words and the items they come from.

    A batch that was searched before brings its earlier ``spans`` and ``items``.
    """
    texts = [words_of(t) for t in batch.column("text").to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    change = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    if "items" in batch.schema.names:
        for start, held, earlier, spans in zip(starts.tolist(), items, *(batch.column(c).to_pylist() for c in ("items", "spans"))):
            held.update(earlier)
            for span in spans:
                change[start + span["first"]] += 1
                change[start + span["last"] + 1] -= 1
    first, phrase = occurrences(texts, phrases)
    np.add.at(change, first, 1)
    np.add.at(change, first + phrases.lengths[phrase], -1)
    found = np.unique(np.searchsorted(starts, first, side="right") - 1 + phrase * len(texts))
    for pair in found.tolist():
        items[pair % len(texts)].update(phrases.items[pair // len(texts)])
    hit = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    begin, end = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    merged: list[list[dict[str, int]]] = [[] for _ in texts]
    for d, a, b in zip((np.searchsorted(starts, begin, side="right") - 1).tolist(), begin.tolist(), end.tolist()):
        merged[d].append({"first": a - int(starts[d]), "last": b - 1 - int(starts[d])})
    return sizes.tolist(), merged, [sorted(x) for x in items]


def _report(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    sizes, spans, items = _search(batch, phrases)
    n_hit = [sum(s["last"] - s["first"] + 1 for s in x) for x in spans]
    return pa.record_batch(
        {
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(sizes, pa.int64()),
            "n_hit": pa.array(n_hit, pa.int64()),
            "n_items": pa.array([len(x) for x in items], pa.int64()),
            "items_sha256": pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
            "contaminated": pa.array([n > 0 for n in n_hit], pa.bool_()),
            "spans": pa.array(spans, _SPANS),
        }
    )


def _noted(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    _, spans, items = _search(batch, phrases)
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "text": batch.column("text"),
        "spans": pa.array(spans, _SPANS), "items": pa.array(items, pa.list_(pa.string())),
    })


def _without_hits(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    _, spans, _ = _search(pa.record_batch({"text": batch.column("text").cast(pa.binary())}), phrases)
    return batch.filter(pa.array([not x for x in spans], pa.bool_()))


def _with_phrases(
    docs: DataFrame, phrases: Phrases, treat: Callable[[pa.RecordBatch, Phrases], pa.RecordBatch], schema: T.StructType | str
) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield treat(batch, held.value)

    return docs.mapInArrow(run, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark phrases, and the items they come from.

    ``spans`` has the merged stretches of hit words by word number, from 0. No row is
    shuffled; for each further block of the benchmark the texts are written once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    blocks = benchmark_blocks(benchmark)
    block = next(blocks)
    for following in blocks:
        noted = "doc_id long, text binary, spans array<struct<first: int, last: int>>, items array<string>"
        texts = saved(_with_phrases(texts, block, _noted, noted), "searched-documents")
        block = following
    return _with_phrases(texts, block, _report, SCHEMA)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark phrase, with all their columns.

    Every row is judged by its own text, whatever its id, and none is shuffled.
    """
    kept = None
    for block in benchmark_blocks(benchmark):
        kept = _with_phrases(docs if kept is None else saved(kept, "searched-documents"), block, _without_hits, docs.schema)
    return kept


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
