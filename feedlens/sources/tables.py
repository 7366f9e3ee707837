"""Readers for the feed, taxonomy, reply, staging and run tables.

Every reader checks the stored column types against the declared schema before
reading, and reads only the columns the caller asks for so the Parquet scan
prunes the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.schemas import INPUT_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored column has a type other than the declared one."""


class EmptyTaxonomyError(ValueError):
    """The taxonomy holds no topic, so no text can be classified."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(declared.elementType, stored.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(declared) is type(stored)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet table with a declared schema.

    Raises ``SchemaMismatchError`` naming the column when the stored type
    differs from the declared one. Only the footer is read for the check.
    """
    check_schema(path, spark.read.parquet(path).schema, schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def check_schema(name: str, found: T.StructType, schema: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` unless ``found`` has every column of ``schema`` with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    for field in schema.fields:
        if field.name in stored and not _compatible(field.dataType, stored[field.name]):
            raise SchemaMismatchError(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatchError(f"{name}: missing declared columns {missing}")


def read_input(
    spark: SparkSession, base_dir: str | Mapping[str, DataFrame | str], name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one of the known input tables with its declared schema.

    ``base_dir`` is the folder of the tables. Where they lie elsewhere, it maps the name of
    each to a DataFrame, such as one read over JDBC, or to the name of a catalog table.
    """
    schema = INPUT_SCHEMAS[name]
    if isinstance(base_dir, str):
        return read_table(spark, table_path(base_dir, name), schema, columns)
    table = base_dir[name]
    held = spark.table(table) if isinstance(table, str) else table
    check_schema(name, held.schema, schema)
    return held.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in columns or schema.names])


ENTRY_COLUMNS = ("entry_id", "feed_id", "hash", "title", "content", "created_at", "changed_at")

#: Exported entries, with their content, in one partition. Spark hands a Python worker up to 10,000 rows
#: of a partition at once; smaller partitions keep its memory the same however many entries there are.
CONTENTS_PER_PARTITION = 1_000


def latest_versions(exports: DataFrame, columns: Sequence[str] = ENTRY_COLUMNS, partitions: int = 0) -> DataFrame:
    """Collapse repeated exports and revisions to each entry's latest version.

    One row per ``entry_id``: the export with the greatest ``changed_at``. Rows
    equal in both are copies, so any of them is that version. Rows are shuffled
    once, by ``entry_id``, into at least ``partitions``; exports repeat too rarely for
    merging them earlier to pay.
    """
    payload = [c for c in columns if c not in ("entry_id",)]
    if "changed_at" not in payload:
        payload.append("changed_at")
    # An explicit partition count: the aggregation reuses this hash
    # partitioning (one shuffle), and adaptive execution does not collapse it,
    # so the CPU-heavy cleaning and scoring that follow keep their parallelism.
    n = max(partitions, parallelism(exports.sparkSession))
    latest = exports.repartition(n, "entry_id").groupBy("entry_id").agg(
        F.max_by(F.struct(*payload), "changed_at").alias("v")
    )
    return latest.select("entry_id", *[F.col(f"v.{c}").alias(c) for c in columns if c != "entry_id"])


def parallelism(spark: SparkSession) -> int:
    """Partition count for CPU-heavy stages: the shuffle setting or the core count."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def read_entries(
    spark: SparkSession, base_dir: str, columns: Sequence[str] = ENTRY_COLUMNS
) -> DataFrame:
    """Feed entries, one row per ``entry_id`` at its latest exported version."""
    needed = list(dict.fromkeys(["entry_id", "changed_at", *columns]))
    exports = read_input(spark, base_dir, "feed_entries", needed)
    return latest_versions(exports, columns, content_partitions(exports) if "content" in columns else 0)


def content_partitions(exports: DataFrame) -> int:
    """Partition count for exported entries with their content."""
    return max(-(-exports.count() // CONTENTS_PER_PARTITION), parallelism(exports.sparkSession))


def read_topics(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    """The whole taxonomy, repeated and retired topics kept.

    Raises ``EmptyTaxonomyError`` when it holds no row (unless ``check`` is off,
    for callers that check it themselves).
    """
    topics = read_input(spark, base_dir, "taxonomy_topics", ["topic_id", "topic", "status"])
    if check:
        require_topics(topics)
    return topics


def require_topics(topics: DataFrame) -> None:
    """Fail clearly when the taxonomy is empty (an aggregate over no topic is undefined)."""
    if topics.isEmpty():
        raise EmptyTaxonomyError("the taxonomy is empty: at least one topic is needed")



# Reference SQL (DuckDB, input tables as views) for the readers.
LATEST_ENTRIES_SQL = """
SELECT entry_id, feed_id, hash, title, content, created_at, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC) AS rn FROM feed_entries)
WHERE rn = 1
"""

TAXONOMY_SQL = "SELECT topic_id, topic, status FROM taxonomy_topics"
