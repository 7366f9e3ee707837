"""Requests to a language model that are never paid for twice.

Every answer goes into a log, a Parquet table keyed by the prompt. Prompts are sent
in rounds, each one Spark job that adds its answers to the log. When the client fails,
a task keeps what it has received so far and sends nothing more; after the round the
job stops with ``RequestsStopped``. The next run with the same log sends only prompts
without an answer. A lost executor or a killed job repeats one round's requests at most.

The log names the kind of a failure but never its message, which may hold credentials.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Request settings sent with every prompt: one completion, at most 1000 output
# tokens, temperature 0.8.
REQUEST_SETTINGS = {"n": 1, "max_tokens": 1000, "temperature": 0.8}
#: Prompts that one round sends, about, and prompts given to the client at once.
ROUND_PROMPTS = 50_000
CALL_PROMPTS = 20

_LOG = "prompt string, text string, failure string, round string, answered_at timestamp"


class CompletionClient(Protocol):
    """Anything that answers a batch of prompts with one reply text each."""

    def complete(self, prompts: list[str], **settings) -> list[str]: ...


class RequestsStopped(RuntimeError):
    """The client failed; the answers received before are in the log."""


def _asked(client: CompletionClient, name: str):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prompts = batch["prompt"].tolist()
            texts, failure = [], None
            while len(texts) < len(prompts) and not failure:
                sent = prompts[len(texts) : len(texts) + CALL_PROMPTS]
                try:
                    replies = list(client.complete(sent, **REQUEST_SETTINGS))
                except Exception as error:  # whatever the caller's client raises
                    failure = type(error).__name__
                else:
                    if len(replies) != len(sent) or None in replies:
                        failure = "MissingReply"
                    else:
                        texts += replies
            rows = [(p, t, None) for p, t in zip(prompts, texts)] + ([(None, None, failure)] if failure else [])
            out = pd.DataFrame(rows, columns=["prompt", "text", "failure"], dtype=object)
            yield out.assign(round=name, answered_at=pd.Timestamp.now("UTC"))
            if failure:
                return

    return ask


class AnswerLog:
    """The answers kept in ``folder``, which a later run can name again."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/answers")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.folder}/answers")

    def answers(self) -> DataFrame:
        """``(prompt, text)``: the first answer to each prompt."""
        return self._rows().where("prompt is not null").groupBy("prompt").agg(F.min_by("text", F.struct("answered_at", "text")).alias("text"))

    def ask(self, prompts: DataFrame, client: CompletionClient, concurrency: int | None = None) -> None:
        """Send every ``prompt`` without an answer to ``client``, once each.

        ``concurrency`` is the number of tasks that call the model at the same time.
        Raises ``RequestsStopped`` when the client fails.
        """
        waiting = f"{self.folder}/waiting-{uuid.uuid4().hex}"
        unanswered = prompts.select("prompt").distinct().join(self.answers(), "prompt", "left_anti")
        unanswered.write.parquet(waiting)
        pending = self.spark.read.schema("prompt string").parquet(waiting)
        rounds = -(-pending.count() // ROUND_PROMPTS)
        for number in range(rounds):
            name = uuid.uuid4().hex
            sent = pending.where(F.pmod(F.xxhash64("prompt"), F.lit(rounds)) == number)
            sent = sent.repartition(concurrency or self.spark.sparkContext.defaultParallelism)
            sent.mapInPandas(_asked(client, name), _LOG).write.mode("append").parquet(f"{self.folder}/answers")
            failures = self._rows().where((F.col("round") == name) & F.col("failure").isNotNull())
            kinds = [r.failure for r in failures.select("failure").distinct().limit(5).collect()]
            if kinds:
                raise RequestsStopped(f"the model client failed ({', '.join(sorted(kinds))}); answers so far are in {self.folder}")
