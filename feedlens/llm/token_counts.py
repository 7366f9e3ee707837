"""Counting the tokens of whole texts with a transducer compiled from a BPE vocabulary.

The transducer reads a word character by character. Its state holds, for every
place where a token that is still open may have begun, the last token before that
place; a transition carries the change in the number of tokens. States and
transitions are compiled when a text first needs them.

A batch of texts is read in chunks, one for each word. White space takes the
transducer back to its start from every state, so the state map of a chunk is
constant: the start, and the tokens emitted on the way, kept for when the word
comes again. Two such maps compose by adding their counts. A prefix scan composes
all chunks of a batch at once, and a text's count is the difference between its ends.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.tables import read_table, slices

#: Words, and transducer states, that a worker remembers before it starts afresh.
MOST_WORDS, MOST_STATES = 500_000, 200_000

#: Control characters that Python's str.split() takes for white space and the tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class TokenTransducer:
    """Token counts of single words, in the byte alphabet of a BPE model with word ends."""

    def __init__(self, model: dict):
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary = set(model["vocab"])
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.made = {token: self.ranks[pair] for token, pair in self.parts.items()}
        stems = (t.removesuffix(self.end) for t in self.vocabulary)
        self.beginnings = {t[:i] for t in stems for i in range(1, len(t) + 1)}
        self.adjacent = lru_cache(200_000)(self._adjacent)
        self._forget()

    def _forget(self) -> None:
        #: Each state is a tuple of (open characters, token before them, its count relative to the newest).
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[dict[str, int]] = [{}]

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (or, if that is empty, begin a word).

        Undoes the merges that made the two tokens, latest first. They stay apart
        unless some merge across their border would have come before one of those.
        """
        limit = never = len(self.ranks)
        while left:
            if self.ranks.get((left, right), never) < limit:
                return False
            if self.made.get(left, -1) > self.made.get(right, -1):
                limit = self.made[left]
                left = self.parts[left][1]
            elif right in self.made:
                limit = self.made[right] + 1
                right = self.parts[right][0]
            else:
                break
        return True

    def _move(self, state: int, char: str) -> tuple[int, int]:
        grown = [(open_ + char, before, n) for open_, before, n in self.states[state] if open_ + char in self.beginnings]
        token, n = next((t, n + 1) for t, before, n in grown if t in self.vocabulary and self.adjacent(before, t))
        following = (*((t, before, m - n) for t, before, m in grown), ("", token, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            self.moves.append({})
            self.ends.append({})
        self.moves[state][char] = number, n
        return number, n

    def _end(self, state: int, char: str) -> int:
        last = ((open_ + char + self.end, before, n) for open_, before, n in self.states[state])
        count = next(n + 1 for t, before, n in last if t in self.vocabulary and self.adjacent(before, t))
        self.ends[state][char] = count
        return count

    def count(self, word: str) -> int:
        """Tokens of ``word``, which must not be empty."""
        if len(self.states) > MOST_STATES:
            self._forget()
        state = total = 0
        for char in word[:-1]:
            state, n = self.moves[state].get(char) or self._move(state, char)
            total += n
        return total + (self.ends[state].get(word[-1]) or self._end(state, word[-1]))


class TextTokenCounter(dict):
    """Token counts by word, filled by the transducer; the file's own rules prepare each new word."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.transducer = TokenTransducer(settings["model"])
        #: Latin letters as the file's rules write them. They never combine with each other.
        self.letters = {i: t for i in range(0x250) if chr(i).isalpha() and len(t := self._pieces(chr(i))) == 1}
        self.letters = {i: t for i, (t,) in self.letters.items()}
        self.latin = frozenset(map(chr, self.letters))
        self.marks = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, self.marks)))

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        if self.latin.issuperset(word):
            count = self.transducer.count(word.translate(self.letters))
        elif word[-1] in ".,;:" and self.latin.issuperset(word[:-1]) and len(word) > 1:
            count = self[word[:-1]] + self[word[-1]]
        else:
            count = sum(map(self.transducer.count, self._pieces(word)))
        self[word] = count
        return count

    def _pieces(self, word: str) -> list[str]:
        plain = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def _words(self, text: str) -> list[str]:
        return re.split("[^\\S\x1c-\x1f]+", text) if _SEPARATORS.search(text) else text.split()

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text, its special strings counted as one token each."""
        special, ends = np.zeros(len(texts), np.int64), np.zeros(len(texts) + 1, np.int64)
        chunks = array("q")
        for i, text in enumerate(texts):
            if text and any(mark in text for mark in self.marks):
                text, special[i] = self.special.subn(" ", text)
            if text:
                chunks.extend(map(self.__getitem__, self._words(text)))
            ends[i + 1] = len(chunks)
        scan = np.zeros(len(chunks) + 1, np.int64)
        np.cumsum(np.frombuffer(chunks, np.int64), out=scan[1:])
        return np.diff(scan[ends]) + special


_counters: dict[int, TextTokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document.

    ``tokenizer_path`` is a file of the ``tokenizers`` library on the driver:
    byte-level BPE over words that end at white space. Its text travels to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that runs several tasks keeps what it has compiled.
        counter = _counters.get(hash(settings.value)) or _counters.setdefault(hash(settings.value), TextTokenCounter(settings.value))
        for batch in slices(batches, "text"):
            text = batch.column("text")
            tokens = counter.counts(text.to_pylist())
            size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "n_bytes": size, "n_tokens": tokens, "over_limit": pa.array(tokens > limit)}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SCHEMA)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the vocabulary of lower-case words."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, base_dir, "documents"), path)
