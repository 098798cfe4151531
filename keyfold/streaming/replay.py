"""Replay archived record tables through a streaming job, for backfills and dry runs."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from keyfold.concurrency import map_concurrently
from keyfold.sources import files
from keyfold.sources.feeds import read_table
from keyfold.sources.scratch import make_scratch_folder
from keyfold.sources.store import Store
from keyfold.sources.text import list_files, write_files
from keyfold.streaming.runner import read_table_stream, read_text_stream

DEFAULT_REPLAY_BATCHES = 3


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., StreamingQuery],
    *,
    order: str = "batch_no",
    n_batches: int = DEFAULT_REPLAY_BATCHES,
) -> Store:
    """Replay whole tables through ``job(*streams, output)``, batched by ranges of ``order``.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    scratch_dir = make_scratch_folder(spark)
    dfs = {table: read_table(spark, data_dir, table) for table in tables}
    replay_batch = _assign_replay_batch(list(dfs.values()), order, n_batches)

    def prepare_stream(table: str) -> DataFrame:
        batched = dfs[table].withColumn("delivery", replay_batch)
        batched.write.partitionBy("delivery").parquet(f"{scratch_dir}/held/{table}")
        input_dir = files.make_folder(spark, f"{scratch_dir}/inbox/{table}")
        return read_table_stream(spark, files.literal(input_dir), table)

    streams = map_concurrently(spark, prepare_stream, tables)
    for i in range(n_batches):
        for table in tables:
            partition = f"{table}/delivery={i}"
            if files.exists(spark, f"{scratch_dir}/held/{partition}"):
                files.move(
                    spark,
                    f"{scratch_dir}/held/{partition}",
                    f"{scratch_dir}/inbox/{partition}",
                )
        job(*streams, f"{scratch_dir}/output").awaitTermination()
    return Store(spark, f"{scratch_dir}/output")


def replay_lines(
    lines: DataFrame,
    job: Callable[[DataFrame, str], StreamingQuery],
    *,
    n_batches: int = DEFAULT_REPLAY_BATCHES,
) -> Store:
    """Replay a line table through ``job(text_stream, output)`` as text files, in name order."""
    spark = lines.sparkSession
    scratch_dir = make_scratch_folder(spark)
    write_files(lines, f"{scratch_dir}/held")
    staged = list_files(spark, files.literal(f"{scratch_dir}/held"))
    input_dir = files.make_folder(spark, f"{scratch_dir}/inbox")
    stream = read_text_stream(spark, files.literal(input_dir))
    for i in range(n_batches):
        for file in staged[
            i * len(staged) // n_batches : (i + 1) * len(staged) // n_batches
        ]:
            files.move(spark, file, f"{input_dir}/{file.rsplit('/', 1)[-1]}")
        job(stream, f"{scratch_dir}/output").awaitTermination()
    return Store(spark, f"{scratch_dir}/output")


def _assign_replay_batch(
    dfs: Sequence[DataFrame], order: str, n_batches: int
) -> Column:
    """Split the range of ``order`` across all ``dfs`` into equal-width buckets, numbered from 0."""
    values = reduce(DataFrame.union, (df.select(order) for df in dfs))
    lower, upper = (
        bound or 0 for bound in values.agg(F.min(order), F.max(order)).first()
    )
    boundaries = (
        lower + (upper - lower + 1) * i // n_batches for i in range(1, n_batches)
    )
    return sum(
        ((col(order) >= boundary).cast("int") for boundary in boundaries), lit(0)
    )
