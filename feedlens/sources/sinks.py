"""Staging sinks: schema-checked appends of classifier and tagger results.

Staging tables are append-only Parquet folders; each append is one Spark
write job whose files become visible together when the job commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.schemas import SCORED_RESULTS

GENERAL_RESULTS = T.StructType([
    T.StructField("feed_title", T.StringType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("related_topic_with_title", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.DateType()),
])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack staging columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` and return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_scored(df: DataFrame, path: str) -> DataFrame:
    """Append wide taxonomy results (one row per entry, typed arrays) to scored staging."""
    return append_rows(_conform(df, SCORED_RESULTS), path)


def append_general(df: DataFrame, path: str) -> DataFrame:
    """Append generated-topics rows (one per title) to general staging."""
    return append_rows(_conform(df, GENERAL_RESULTS), path)
