"""Where jobs keep their outputs, and the per-load clock and user.

Jobs that write (staging appends, the vault, streams, models) use a folder
under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


class MissingWorkFolder(RuntimeError):
    """The session names no shared checkpoint folder to write to."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder this session writes to (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise MissingWorkFolder("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``."""
    return f"{work_dir(spark)}/feedlens/{name}-{uuid.uuid4().hex}"


def load_clock() -> dt.datetime:
    """The load time, taken once so every table of one load carries the same stamp.

    It carries its time zone, so Spark stores the same instant wherever the driver runs.
    """
    return dt.datetime.now(dt.timezone.utc)


def current_user(spark: SparkSession) -> str:
    """The user the load runs as."""
    return spark.sparkContext.sparkUser()


def run_date() -> dt.date:
    """Today's UTC date, the date stamped on staged results."""
    return dt.datetime.now(dt.timezone.utc).date()
