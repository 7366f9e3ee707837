"""Reading the corpus tables, and writing intermediate results to the shared work folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from feedlens import runtime
from feedlens.sources.tables import table_path

#: A text column in this many bytes or less is handled at once by the Python operators.
SLICE_BYTES = 16_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus in ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read again.

    Later steps then start from files that survive a lost executor.
    """
    folder = runtime.run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that ``column`` holds at most ``most`` bytes.

    A single longer text makes a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(lengths.tolist()):
            if held and held + n > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
