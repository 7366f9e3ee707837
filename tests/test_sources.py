"""Input tables from a folder, from the catalog and as DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens import jobs
from feedlens.sources.tables import CONTENTS_PER_PARTITION, SchemaMismatchError, read_entries, read_input


def test_tables_may_lie_in_the_catalog_or_come_as_dataframes(spark, sf0001):
    names = ("feed_entries", "taxonomy_topics", "encoder_weights")
    held = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in names}
    held["feed_entries"].withColumn("extra", F.lit(1)).createOrReplaceTempView("exported_entries")
    source = held | {"feed_entries": "exported_entries"}
    for name in names:
        assert read_input(spark, source, name).schema.simpleString() == read_input(spark, sf0001, name).schema.simpleString()
    for model in (jobs.HASHED.name, jobs.MINILM.name):
        found, wanted = (
            sorted(map(repr, jobs.classify_latest_entries(spark, place, 5, model).collect())) for place in (source, sf0001)
        )
        assert found == wanted and len(found) == 5 and all(repr(model) in row for row in found)


def test_a_column_of_another_type_is_refused(spark, sf0001):
    topics = spark.read.parquet(f"{sf0001}/taxonomy_topics.parquet")
    with pytest.raises(SchemaMismatchError, match="topic_id"):
        read_input(spark, {"taxonomy_topics": topics.withColumn("topic_id", F.col("topic_id").cast("string"))}, "taxonomy_topics")
    with pytest.raises(SchemaMismatchError, match="missing"):
        read_input(spark, {"taxonomy_topics": topics.drop("topic")}, "taxonomy_topics")


def test_partitions_of_entries_do_not_grow_with_the_table(spark, sf0001):
    # Entries made up for the test.
    n = 20 * CONTENTS_PER_PARTITION
    entry = read_input(spark, sf0001, "feed_entries").limit(1)
    exports = spark.range(n).crossJoin(F.broadcast(entry.drop("entry_id"))).withColumnRenamed("id", "entry_id")
    read = read_entries(spark, {"feed_entries": exports}, ("entry_id", "content"))
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and max(sizes) < 1.5 * CONTENTS_PER_PARTITION
