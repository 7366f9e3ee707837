"""Finding personal data in whole texts.

Emails, internet addresses, payment cards and phone numbers of fixed form are
found by pattern. A linear-chain conditional random field over the shapes of words
adds what has another form, such as local phone numbers and access keys. It is
trained from the small labelled table ``personal_data_examples.txt`` and decoded by
Viterbi over all lines of a batch at once.

Offsets are code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table, slices

KINDS = ("email", "ip", "card", "phone", "secret")
#: The states of the chain: a word outside any span, or inside one of a kind.
STATES = ("", *KINDS)

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number that follows another digit would have matched with it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    start, at = 0, text.find("@")
    while at >= 0:
        begin = start + len(text[start:at].rstrip(_LOCAL_PART))
        found = _DOMAIN.match(text, at + 1) if begin < at else None
        if found:
            yield begin, 0, found.end()
        start = found.end() if found else at + 1
        at = text.find("@", start)


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of everything in a fixed form, leftmost first for each kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


# A word's shape: how many of its bytes are of each class, counted in one sum with a field of 12 bits for each.
_CLASSES = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", ":", "-._()/+", "@")
_FIELDS = np.zeros(256, np.int64)
for _i, _group in enumerate(_CLASSES):
    _FIELDS[list(_group.encode())] = 1 << 12 * _i
#: Upper bounds of the groups that each count falls in: digits, letters, colons, joints, at signs, length.
_BOUNDS = ((0, 1, 2, 4, 7, 11), (0, 2, 9), (0, 2), (0, 1, 3), (0,), (2, 5, 12, 18))
_SIZES = tuple(len(b) + 1 for b in _BOUNDS)
SHAPES = int(np.prod(_SIZES))
_GROUPED = [np.searchsorted(b, np.arange(4096)).astype(np.int32) for b in _BOUNDS]


def word_shapes(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, end and shape of every word in UTF-8 bytes; words end at ASCII white space and controls."""
    edges = np.flatnonzero(np.diff(buffer > 32, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    sums = np.zeros(len(buffer) + 1, np.int64)
    np.cumsum(_FIELDS[buffer], out=sums[1:])
    counts = sums[end] - sums[begin]
    shape = np.zeros(len(begin), np.int32)
    for i, size in enumerate(_SIZES):
        n = counts >> 12 * i & 4095 if i < len(_CLASSES) else np.minimum(end - begin, 4095)
        shape = shape * size + _GROUPED[i][n]
    return begin, end, shape


def _inputs() -> np.ndarray:
    """For each shape, the numbers of its features: one for each count's group, and one for the shape itself."""
    groups = np.stack(np.unravel_index(np.arange(SHAPES), _SIZES), 1) + np.cumsum((0, *_SIZES[:-1]))
    return np.c_[groups, np.arange(SHAPES) + sum(_SIZES)]


class ShapeTagger:
    """The chain's log weights: of each state for each shape, and of each step from state to state."""

    def __init__(self, emission: np.ndarray, step: np.ndarray):
        self.emission, self.step = emission.astype(np.float32), step.astype(np.float32)

    def decode(self, shapes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The best state of every word; the sequences ``begin, length`` cover ``shapes`` in order."""
        by = np.argsort(-length, kind="stable")
        begin, length = begin[by], length[by]
        open_ = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
        best = np.zeros((len(shapes), len(STATES)), np.int8)
        states = np.zeros(len(shapes), np.int8)
        final = np.zeros(len(length), np.int8)
        score = self.emission[shapes[begin]]
        for t in range(1, len(open_) + 1):
            n = open_[t] if t < len(open_) else 0
            final[n : len(score)] = score[n:].argmax(1)
            if not n:
                break
            score, at = score[:n], begin[:n] + t
            top, source = score[:, :1] + self.step[0], np.zeros((n, len(STATES)), np.int8)
            for s in range(1, len(STATES)):
                other = score[:, s : s + 1] + self.step[s]
                better = other > top
                top[better] = other[better]
                source[better] = s
            best[at] = source
            score = top + self.emission[shapes[at]]
        states[begin + length - 1] = final
        for t in range(len(open_) - 1, 0, -1):
            at = begin[: open_[t]] + t
            states[at - 1] = best[at, states[at]]
        return states


def train_tagger(examples: Iterable[str], rounds: int = 300, rate: float = 0.1, decay: float = 0.02) -> ShapeTagger:
    """Fit the field to lines in which ``[kind words]`` marks a span, by gradient steps on the likelihood."""
    lines = []
    for line in examples:
        marks, plain, last = [], "", 0
        for m in re.finditer(rf"\[({'|'.join(KINDS)}) ([^]]+)\]", line):
            plain += line[last : m.start()]
            marks.append((len(plain.encode()), len((plain + m[2]).encode()), STATES.index(m[1])))
            plain, last = plain + m[2], m.end()
        begin, _, shape = word_shapes(np.frombuffer((plain + line[last:]).encode(), np.uint8))
        lines.append((shape, np.array([next((s for a, b, s in marks if a <= at < b), 0) for at in begin], np.int64)))
    inputs, n = _inputs(), len(STATES)
    weights, step = np.zeros((inputs.max() + 1, n)), np.zeros((n, n))
    speed_w, speed_s = np.zeros_like(weights), np.zeros_like(step)
    for _ in range(rounds):
        slope_w, slope_s = -decay * weights, -decay * step
        emission = weights[inputs].sum(1)
        for shape, truth in lines:
            given = emission[shape]
            forward, backward = given.copy(), np.zeros_like(given)
            for t in range(1, len(shape)):
                forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + step, axis=0)
            for t in range(len(shape) - 2, -1, -1):
                backward[t] = np.logaddexp.reduce(step + given[t + 1] + backward[t + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            error = np.eye(n)[truth] - np.exp(forward + backward - total)
            np.add.at(slope_w, inputs[shape], error[:, None, :])
            pairs = np.exp(forward[:-1, :, None] + step + (given + backward)[1:, None, :] - total)
            slope_s -= pairs.sum(0)
            np.add.at(slope_s, (truth[:-1], truth[1:]), 1)
        speed_w, speed_s = speed_w + slope_w**2, speed_s + slope_s**2
        weights += rate * slope_w / np.sqrt(speed_w + 1e-8)
        step += rate * slope_s / np.sqrt(speed_s + 1e-8)
    return ShapeTagger(weights[inputs].sum(1), step)


def labelled_examples() -> list[str]:
    """The labelled table: invented lines with their personal data marked."""
    return resources.files(__package__).joinpath("personal_data_examples.txt").read_text("utf-8").splitlines()


def tagged_spans(texts: list[bytes], tagger: ShapeTagger) -> list[list[Span]]:
    """Spans of words in one state, by text; a line of text is one sequence."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begin, end, shape = word_shapes(buffer)
    found: list[list[Span]] = [[] for _ in texts]
    if not len(begin):
        return found
    line = np.searchsorted(np.flatnonzero(buffer == 10), begin)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    states = tagger.decode(shape, first, np.diff(first, append=len(begin)))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    fresh = (np.diff(states, prepend=0) != 0) | (np.diff(line, prepend=-1) != 0)
    heads = np.flatnonzero(fresh)
    tails = np.r_[heads[1:], len(states)] - 1
    for a, b in zip(heads[states[heads] > 0], tails[states[heads] > 0]):
        d = int(np.searchsorted(starts, begin[a], side="right")) - 1
        text, at = texts[d], int(begin[a] - starts[d])
        words = text[at : int(end[b] - starts[d])].decode()
        inner = words.rpartition("=")[2].strip("\"'.,;:!?()[]<>")
        if inner:
            offset = len(text[:at].decode()) + words.index(inner)
            found[d].append((offset, int(states[a]) - 1, offset + len(inner)))
    return found


def _written(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """One row per document: counts and a digest of the pattern spans, and ``spans`` with all.

    The tagger's spans are added where no pattern span overlaps them.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4_000_000):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            spans = []
            for known, more in zip(base, tagged_spans([t.encode() for t in texts], model.value)):
                added = [m for m in more if not any(a < m[2] and m[0] < b for a, _, b in known)] if more else []
                spans.append(_written(sorted(known + added)))
            columns = {
                f"n_{kind}": pa.array([sum(k == i for _, k, _ in x) for x in base], pa.int64())
                for i, kind in enumerate(KINDS[:4])
            }
            digests = [hashlib.sha256(_written(x).encode()).hexdigest() for x in base]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **columns, "base_sha256": digests, "spans": spans})

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, base_dir, "documents"), train_tagger(labelled_examples()))
