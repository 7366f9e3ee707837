"""Jobs against their reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from feedlens import jobs
from feedlens.operators import staging as stg
from feedlens.plans import reports
from feedlens.sources import tables

TABLES = ("feed_entries", "feed_sources", "taxonomy_topics", "model_replies", "scored_staging",
          "general_staging", "job_runs", "algorithm_changes", "embeddings")


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


def test_feed_activity_counts(spark, sf001, duck):
    got = jobs.feed_activity_summary(spark, sf001).drop("n_empty_content")
    expected = duck.execute(reports.FEED_ACTIVITY_COUNTS_SQL).fetchdf()
    columns = got.columns
    exp_rows = [dict(zip(expected.columns, r)) for r in expected.itertuples(index=False)]
    assert _rows([r.asDict() for r in got.collect()], columns) == _rows(exp_rows, columns)
