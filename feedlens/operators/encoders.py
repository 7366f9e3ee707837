"""Text encoders and the embedding operator.

An encoder turns a batch of texts into a float matrix. It is created on the
Spark driver as a small, picklable description and loads its model lazily,
once per Python worker. Four kinds exist:

* ``HashedBagOfWords``: model-free hashed token counts. Counts are integers, so
  dot products are exact and results reproduce bit for bit on any engine.
* ``SeededRandom``: model-free seeded vectors for a chance-level baseline.
* ``SentenceEncoder``: a pretrained sentence-embedding model, optionally with a
  retrieval instruction. It needs the ``sentence_transformers`` or
  ``InstructorEmbedding`` package on the workers.
* ``TokenVectors``: trained token vectors from a table, added up for each text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest table of token vectors, in bytes, that is sent to the workers.
MAX_WEIGHT_BYTES = 512 * 1024 * 1024

#: Vector components that a worker holds at once (one text's at least).
SLICE_COMPONENTS = 500_000
#: Tokens whose buckets a worker remembers.
MAX_KNOWN_TOKENS = 100_000

RETRIEVAL_INSTRUCTION = "Represent the query for retrieval: "


class Encoder:
    """Base class: ``name`` is stored as the model name of every result."""

    name: str
    dim: int

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return a ``(len(texts), dim)`` float matrix; null texts encode as ''."""
        raise NotImplementedError


_TOKEN_BUCKETS: dict[tuple[int, str], int] = {}


@dataclass(frozen=True)
class HashedBagOfWords(Encoder):
    """Hashed bag-of-words counts.

    Lower-case the text, take maximal runs of Unicode letters and digits as
    tokens, and add 1 to bucket ``int(md5(token)[:8 hex], 16) % buckets``.
    A text with no token gives the zero vector.
    """

    buckets: int = 256
    name: str = "Hashed Bag of Words"

    @property
    def dim(self) -> int:
        return self.buckets

    def bucket(self, token: str) -> int:
        key = (self.buckets, token)
        b = _TOKEN_BUCKETS.get(key)
        if b is None:
            digest = hashlib.md5(token.encode("utf-8")).digest()
            b = int.from_bytes(digest[:4], "big") % self.buckets
            if len(_TOKEN_BUCKETS) >= MAX_KNOWN_TOKENS:
                _TOKEN_BUCKETS.clear()
            _TOKEN_BUCKETS[key] = b
        return b

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        import regex

        token = regex.compile(r"[\p{L}\p{N}]+")
        out = np.zeros((len(texts), self.buckets), dtype=np.float32)
        for i, text in enumerate(texts):
            if not text:
                continue
            ids = [self.bucket(w) for w in token.findall(text.lower())]
            if ids:
                out[i] = np.bincount(ids, minlength=self.buckets)
        return out


@dataclass(frozen=True)
class SeededRandom(Encoder):
    """Seeded model-free vectors in [-1, 1] for a chance-level baseline.

    The vector of a text is drawn from a generator seeded by ``seed`` and the
    MD5 of the text, so every component depends on seed, text and index only:
    equal texts get equal vectors on any worker, in any order.
    """

    dims: int = 1352
    seed: int = 0
    name: str = "Fake Embeddings"

    @property
    def dim(self) -> int:
        return self.dims

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        out = np.empty((len(texts), self.dims), dtype=np.float32)
        for i, text in enumerate(texts):
            digest = hashlib.md5((text or "").encode("utf-8")).digest()
            words = [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]
            rng = np.random.Generator(np.random.PCG64(np.random.SeedSequence([self.seed, *words])))
            out[i] = rng.uniform(-1.0, 1.0, self.dims)
        return out


_MODELS: dict[tuple[str, str], object] = {}


@dataclass(frozen=True)
class SentenceEncoder(Encoder):
    """A pretrained sentence encoder, loaded once per Python worker.

    ``instruction`` selects an instruction-following model (the same retrieval
    instruction is applied to topics and entries). ``model_path`` may name a
    local or shared copy of the weights.
    """

    model_name: str = "all-MiniLM-L6-v2"
    name: str = "Sentence Transformers Embeddings"
    dims: int = 384
    instruction: str | None = None
    model_path: str | None = None

    @property
    def dim(self) -> int:
        return self.dims

    def _model(self):
        key = (self.model_path or self.model_name, self.instruction or "")
        model = _MODELS.get(key)
        if model is None:
            if self.instruction is None:
                from sentence_transformers import SentenceTransformer

                model = SentenceTransformer(self.model_path or self.model_name)
            else:
                from InstructorEmbedding import INSTRUCTOR

                model = INSTRUCTOR(self.model_path or self.model_name)
            _MODELS[key] = model
        return model

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        items = [t or "" for t in texts]
        if self.instruction is not None:
            items = [[self.instruction, t] for t in items]
        return np.asarray(self._model().encode(items), dtype=np.float32)


# The encoders each classifier variant stores under its model name.
MINILM = SentenceEncoder()
HUB_DEFAULT = SentenceEncoder(
    model_name="sentence-transformers/all-mpnet-base-v2", name="Hugging Face Hub", dims=768
)
INSTRUCTED = SentenceEncoder(
    model_name="hkunlp/instructor-large",
    name="Instruct Embeddings",
    dims=768,
    instruction=RETRIEVAL_INSTRUCTION,
)


class MissingWeights(ValueError):
    """The table of token vectors holds none for the encoder."""


@dataclass(frozen=True)
class TokenVectors(Encoder):
    """The sum of the vectors of a text's tokens.

    Tokens are those of ``HashedBagOfWords``; unknown ones add nothing, so a text
    without any known token gives the zero vector. ``instruction`` goes before
    every text. ``table`` is a broadcast pair: the row of each token, and the rows.
    """

    name: str
    dim: int
    table: Broadcast
    instruction: str = ""

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        import regex

        token = regex.compile(r"[\p{L}\p{N}]+")
        rows, vectors = self.table.value
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            known = [rows[w] for w in token.findall((self.instruction + (text or "")).lower()) if w in rows]
            if known:
                distinct, counts = np.unique(known, return_counts=True)
                out[i] = counts.astype(np.float32) @ vectors[distinct]
        return out


def token_vectors(weights: DataFrame, name: str, instruction: str = "", max_bytes: int = MAX_WEIGHT_BYTES) -> TokenVectors:
    """The encoder ``name`` of a table ``(model_name, token, vector)``.

    A vocabulary is a fixed part of a trained model and does not grow with the
    texts; its size is checked before it is sent to the workers. A token given
    twice keeps its greatest vector; rows without a token or vector are left out.
    """
    own = weights.filter((F.col("model_name") == name) & F.col("token").isNotNull() & F.col("vector").isNotNull())
    size, dims = own.agg(F.sum(F.size("vector").cast("long")) * 4, F.max(F.size("vector"))).first()
    if not size:
        raise MissingWeights(f"no token vectors for {name!r}")
    if size > max_bytes:
        raise ValueError(f"token vectors of {size} bytes, over the limit of {max_bytes}")
    held = own.groupBy("token").agg(F.max("vector").alias("vector")).orderBy("token").toArrow()
    rows = {token: i for i, token in enumerate(held["token"].to_pylist())}
    vectors = held["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return TokenVectors(name, dims, weights.sparkSession.sparkContext.broadcast((rows, vectors)), instruction)


def embed_udf(encoder: Encoder):
    """Arrow-batched pandas UDF: text -> ``array<float>`` vector of ``encoder``.

    Vectors are much larger than texts, so they return to Spark a slice of a batch at a time.
    """
    rows = max(1, SLICE_COMPONENTS // encoder.dim)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for start in range(0, len(texts), rows):
                matrix = encoder.encode([t if isinstance(t, str) else "" for t in texts.iloc[start : start + rows]])
                yield pd.Series(list(matrix))

    return embed


def embed_texts(df: DataFrame, text_col: str, encoder: Encoder, out_col: str = "vector") -> DataFrame:
    """Add the vector of ``text_col`` under ``encoder`` as ``out_col``."""
    return df.withColumn(out_col, embed_udf(encoder)(F.col(text_col)))


def embedding(text: Column | str, encoder: Encoder) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return embed_udf(encoder)(c)
