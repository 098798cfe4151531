"""Partition-local reductions for cases that Spark's built-in aggregates do not cover."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.types import StructType

CHUNK_ROWS = 250_000
CHUNK_BYTES = 64 * 2**20

TASKS_PER_MERGE = 1024


def merge_group_id() -> Column:
    """Return an ID shared by adjacent partitions, for a two-stage merge of partial results."""
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def map_chunks(
    df: DataFrame, reduce_func: Callable[[pa.RecordBatch], pa.Table], schema: StructType
) -> DataFrame:
    """Apply a vectorised function to each partition, in non-empty chunks of bounded size.

    Define ``reduce_func`` inside the calling function and use only NumPy and Arrow in it. It is
    then pickled by value, so executors do not need this package installed.
    """
    max_rows, max_bytes = CHUNK_ROWS, CHUNK_BYTES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows, n_bytes = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            n_rows = n_rows + len(batch)
            n_bytes = n_bytes + batch.nbytes
            if n_rows >= max_rows or n_bytes >= max_bytes:
                yield from reduce_func(pa.concat_batches(buffer)).to_batches()
                buffer, n_rows, n_bytes = [], 0, 0
        if n_rows:
            yield from reduce_func(pa.concat_batches(buffer)).to_batches()

    return df.mapInArrow(process_partition, schema.toNullable())
