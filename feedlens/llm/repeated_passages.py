"""Removing passages that occur more than once anywhere in a corpus, byte for byte.

A passage is any string of ``length`` bytes; matches never cross documents.

1. Documents are packed into shards. Each passage is known by an anchor, the least hash
   of the short strings in it, so equal passages have equal anchors. Neighbouring
   passages mostly share one and make a stretch.
2. The anchors of all shards are merged in sorted order. A stretch whose anchor occurs
   once is done, as is one that occurs as a whole elsewhere. The rest, one copy each,
   may hold repeated passages in part.
3. These are laid end to end by anchor, as shards of their own. A suffix array and the
   common prefixes of its neighbours tell which passages in them repeat.
4. Every shard of documents looks up its stretches and removes what they cover.

An anchor that too many different stretches have, as a short line in very many documents
gives, is avoided: its passages take another anchor where they have one, from the text
around the line. So no task holds all stretches around a frequent line.

Every row is a document of its own, whatever its id. Null and empty texts are documents
without bytes. Passages are found by 128-bit hashes before they are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.suffix_array import eight_bytes, repeated
from feedlens.llm.tables import read_table, saved, slices

#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 4_000_000
#: Bytes of stretches that one suffix array holds, about. Sorting them takes some 100 times as much memory.
ARRAY_BYTES = 2_000_000
#: Stretches whose anchors one task compares, about.
TASK_STRETCHES = 1_000_000
#: An anchor is avoided if more different stretches have it.
MOST_STRETCHES = 20_000
#: Stands between stretches; no text in UTF-8 has this byte.
_BETWEEN = b"\xff"

_WHOLE, _OPEN, _LENT = 1, 2, 3
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash below 2**62 of the ``width`` bytes (8, 16, 32 or 64) from each place that has as many."""
    found = eight_bytes(data)[: max(len(data) - 7, 0)] * _MIX[0]
    known = 8
    while known < width:
        found ^= found >> np.uint64(31)
        found = found[:-known] * _MIX[1] + found[known:]
        known *= 2
    found ^= found >> np.uint64(29)
    found *= _MIX[2]
    return found >> np.uint64(2)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    known = 1
    while 2 * known <= width:
        values = np.minimum(values[:-known], values[known:])
        known *= 2
    return np.minimum(values[: len(values) - (width - known)], values[width - known :]) if width > known else values


class Stretches:
    """The stretches of texts laid end to end.

    ``begin`` and ``end`` bound each one's bytes, ``anchor`` is that of all its passages
    and ``inner`` says whether it may hold one passage twice.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, length: int, avoided: np.ndarray):
        width = max(w for w in (8, 16, 32, 64) if w == 8 or 3 * w <= length)
        ends = np.cumsum(sizes)
        long_enough = sizes >= length
        starts, stops = (ends - sizes)[long_enough], ends[long_enough] - length + 1
        if not len(starts):
            self.begin = self.end = np.zeros(0, np.int64)
            self.anchor, self.inner = np.zeros(0, np.int64), np.zeros(0, bool)
            return
        hashes = _string_hashes(data, width)
        if len(avoided):
            place = np.minimum(np.searchsorted(avoided, hashes), len(avoided) - 1)
            hashes[avoided[place] == hashes] |= np.uint64(1 << 62)
        span = length - width + 1
        least = _least_in_windows(hashes, span)
        new = np.zeros(len(least) + 1, bool)
        new[1:-1] = least[1:] != least[:-1]
        inside = np.zeros(len(least) + 1, np.int8)
        inside[starts] += 1
        inside[stops] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        new[starts] = True
        first = np.flatnonzero(new[:-1] & inside)
        new[stops] = True
        last = np.flatnonzero(new)
        last = last[np.searchsorted(last, first, side="right")]  # behind the last passage
        self.begin, self.end = first, last + length - 1
        self.anchor = least[first].astype(np.int64)
        self.inner = last - first > span
        # Its anchor's string occurs again before the last passage, or twice in it.
        earlier = np.concatenate([[0], np.cumsum(hashes[: len(least)] == least)])
        self.inner |= earlier[last - 1] > earlier[first]
        windows = np.lib.stride_tricks.sliding_window_view(hashes, span)
        for at in range(0, len(first), 10_000):
            rows = slice(at, at + 10_000)
            self.inner[rows] |= np.sum(windows[last[rows] - 1] == least[first[rows], None], axis=1) > 1

    def digests(self, data: bytes) -> np.ndarray:
        digest = xxhash.xxh3_64_intdigest
        ends = zip(self.begin.tolist(), self.end.tolist())
        return np.fromiter((digest(data[a:b]) for a, b in ends), np.uint64, len(self.begin)).astype(np.int64)


def _shards(docs: DataFrame) -> DataFrame:
    """``docs`` in shards ``(shard, doc_ids, sizes, text, n_bytes)``; ``text`` is compressed."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 33)
        for batch in slices(batches, "text", SHARD_BYTES):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            yield pa.record_batch({
                "shard": pa.array([next(numbers)]),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([sizes.tobytes()], pa.binary()),
                "text": pa.array([zstandard.compress(b"".join(texts), 1)], pa.binary()),
                "n_bytes": pa.array([int(sizes.sum())]),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return saved(rows.mapInArrow(pack, "shard long, doc_ids array<long>, sizes binary, text binary, n_bytes long"), "text-shards")


def _unpacked(row: dict, length: int, avoided: np.ndarray) -> tuple[bytes, np.ndarray, Stretches]:
    data = zstandard.decompress(row["text"]) if row["n_bytes"] else b""
    sizes = np.frombuffer(row["sizes"], np.int64)
    return data, sizes, Stretches(np.frombuffer(data, np.uint8), sizes, length, avoided)


def _fates(table: pa.Table) -> pa.Table:
    """What becomes of stretches with an anchor in common; those found nowhere else are left out."""
    anchor, digest, shard = (table.column(c).to_numpy() for c in ("anchor", "digest", "shard"))
    order = np.lexsort((shard, digest, anchor))
    anchor, digest, shard = anchor[order], digest[order], shard[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new = new_anchor | np.concatenate([[True], digest[1:] != digest[:-1]])
    text, by_anchor = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    several = np.bincount(text, table.column("several").to_numpy(zero_copy_only=False)[order].astype(np.int64) + 1)[text] > 1
    inner = table.column("inner").to_numpy(zero_copy_only=False)[order]
    others = np.bincount(by_anchor, new)[by_anchor] > 1
    fate = np.where(several, np.where(others & new, _LENT, _WHOLE), np.where(others | inner, _OPEN, 0)).astype(np.int8)
    told = fate > 0
    return pa.table({"shard": shard[told], "anchor": anchor[told], "digest": digest[told], "fate": fate[told]})


_FATES = "shard long, anchor long, digest long, fate byte"


def _marked(shards: DataFrame, length: int, avoided: np.ndarray) -> DataFrame:
    """The different stretches of each shard; ``mates`` counts those with the same anchor there."""
    held = shards.sparkSession.sparkContext.broadcast(avoided)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, _, found = _unpacked(row, length, held.value)
                digest = found.digests(data)
                order = np.lexsort((digest, found.anchor))
                anchor, digest, inner = found.anchor[order], digest[order], found.inner[order]
                new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])])[: len(order)])
                _, which, mates = np.unique(anchor[new], return_inverse=True, return_counts=True)
                # Stretches that the shard holds several times travel once.
                yield pa.record_batch({
                    "shard": np.full(len(new), row["shard"]), "anchor": anchor[new], "digest": digest[new],
                    "several": pa.array(np.diff(new, append=len(order)) > 1), "inner": pa.array(inner[new]),
                    "mates": pa.array(mates[which].astype(np.int32)),
                })

    schema = "shard long, anchor long, digest long, several boolean, inner boolean, mates int"
    return saved(shards.select("shard", "sizes", "text", "n_bytes").mapInArrow(mark, schema), "stretches")


def _frequent(marks: DataFrame) -> np.ndarray:
    """The anchors of too many different stretches, at most one for each ``MOST_STRETCHES`` of them.

    A frequent anchor has several stretches in most shards, so only such are counted.
    """
    counts = marks.where("mates > 1").groupBy("anchor").count().where(F.col("count") > MOST_STRETCHES)
    # Passages of avoided strings alone keep such an anchor, marked by a high bit.
    found = [r.anchor for r in counts.select("anchor").collect() if r.anchor < 1 << 62]
    return np.array(sorted(found), np.uint64)


def _spans(shards: DataFrame, fates: DataFrame, length: int, avoided: np.ndarray) -> DataFrame:
    """``(shard, begin, end, anchor, text)``: bytes that repeat, and with ``text`` the stretches still to be compared."""
    held = shards.sparkSession.sparkContext.broadcast(avoided)

    def tell(shard: pa.Table, fates: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"begin": [], "end": [], "anchor": [], "whole": [], "text": []}
        number = 0
        for row in shard.to_pylist() if fates.num_rows else ():
            number = row["shard"]
            data, _, found = _unpacked(row, length, held.value)
            fate = dict(zip(zip(*(fates.column(c).to_pylist() for c in ("anchor", "digest"))), fates.column("fate").to_pylist()))
            known = np.isin(found.anchor, fates.column("anchor").to_numpy())
            for name in ("begin", "end", "anchor"):
                setattr(found, name, getattr(found, name)[known])
            keys = zip(found.anchor.tolist(), found.digests(data).tolist())
            for key, begin, end in zip(keys, found.begin.tolist(), found.end.tolist()):
                what = fate.get(key)
                if what is None:
                    continue
                text = data[begin:end] if what != _WHOLE else None
                if what == _LENT:
                    fate[key] = _WHOLE
                if text is None and rows["end"] and rows["text"][-1] is None and begin <= rows["end"][-1] and rows["whole"][-1]:
                    rows["end"][-1] = end
                    continue
                for name, value in zip(rows, (begin, end, key[0], what != _OPEN, text)):
                    rows[name].append(value)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        columns = {k: pa.array(v, t) for (k, v), t in zip(rows.items(), types)}
        return pa.table({"shard": pa.array([number] * len(rows["begin"]), pa.int64()), **columns})

    schema = "shard long, begin long, end long, anchor long, whole boolean, text binary"
    told = shards.select("shard", "sizes", "text", "n_bytes").groupBy("shard").cogroup(fates.groupBy("shard"))
    return saved(told.applyInArrow(tell, schema), "repeated-stretches")


def _compared(stretches: DataFrame, length: int) -> DataFrame:
    """``(shard, begin, end)``: the repeated bytes of stretches that repeat in part."""
    size = stretches.agg(F.sum(F.length("text"))).first()[0] or 0

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("text").to_pylist()
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        found = repeated(np.frombuffer(_BETWEEN.join([*texts, b""]), np.uint8), length)
        starts = np.cumsum(sizes) - sizes
        inside = np.zeros(len(found) + 1, np.int8)
        inside[starts] += 1
        inside[starts + sizes - length] -= 1  # from here on, ``length`` bytes would pass the end
        found &= np.cumsum(inside[:-1], dtype=np.int8) > 0
        change = np.diff(found.astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        which = np.searchsorted(starts, first, side="right") - 1
        begin = table.column("begin").to_numpy()[which] + first - starts[which]
        mine = ~table.column("whole").to_numpy(zero_copy_only=False)[which]
        return pa.table({
            "shard": table.column("shard").to_numpy()[which][mine],
            "begin": begin[mine], "end": (begin + last - first + length - 1)[mine],
        })

    tasks = 1 + size // ARRAY_BYTES
    dealt = stretches.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(compare, "shard long, begin long, end long")


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every document's text without its repeated passages, as bytes.

    Each byte goes that lies in a string of ``length`` bytes (24 at least) which begins
    anywhere else too, in the same document or another. ``n_spans`` counts the unbroken
    runs of removed bytes.
    """
    if length < 24:
        raise ValueError(f"passages need 24 bytes at least, not {length}")
    shards = _shards(docs)
    avoided = np.zeros(0, np.uint64)
    marks = _marked(shards, length, avoided)
    while len(frequent := _frequent(marks)):
        avoided = np.union1d(avoided, frequent)
        marks = _marked(shards, length, avoided)
    size = shards.agg(F.sum("n_bytes")).first()[0] or 0
    tasks = 1 + size // (length // 3) // TASK_STRETCHES
    dealt = marks.drop("mates").withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    fates = saved(dealt.groupBy("task").applyInArrow(_fates, _FATES), "stretch-fates")
    told = _spans(shards, fates, length, avoided)
    partly = _compared(told.where("text is not null"), length)
    spans = told.where("whole").select("shard", "begin", "end").unionByName(partly)

    def cut(shard: pa.Table, spans: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for row in shard.to_pylist():
            data = np.frombuffer(zstandard.decompress(row["text"]) if row["n_bytes"] else b"", np.uint8)
            sizes = np.frombuffer(row["sizes"], np.int64)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, spans.column("begin").to_numpy(), 1)
            np.add.at(change, spans.column("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            ends = np.cumsum(sizes)
            for doc_id, begin, end in zip(row["doc_ids"], (ends - sizes).tolist(), ends.tolist()):
                out = gone[begin:end]
                removed = int(np.count_nonzero(out))
                runs = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[0]) if removed else 0
                kept = (data[begin:end][~out] if removed else data[begin:end]).tobytes()
                for name, value in zip(columns, (doc_id, end - begin, removed, runs, kept)):
                    columns[name].append(value)
        types = (*[pa.int64()] * 4, pa.binary())
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(columns.items(), types)})

    whole = shards.groupBy("shard").cogroup(spans.groupBy("shard"))
    return whole.applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat anywhere."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
