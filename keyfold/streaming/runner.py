"""Read file streams and commit each micro-batch as one version of a job's output."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from keyfold.sources import files
from keyfold.sources.feeds import TABLE_SCHEMAS
from keyfold.sources.store import Draft, Store
from keyfold.sources.text import as_lines, read_lines, report_skipped_files


def read_table_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a record table as they appear anywhere under a folder."""
    _warn_of_hidden_files(spark, folder)
    return (
        _make_stream_reader(spark, max_files)
        .schema(TABLE_SCHEMAS[table])
        .parquet(folder)
    )


def read_text_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream text files as they appear, with the same schema as ``read_lines``."""
    _warn_of_hidden_files(spark, folder)
    return as_lines(_make_stream_reader(spark, max_files).text(folder))


def publish_stream(
    stream: DataFrame,
    output: str,
    job: str,
    process_batch: Callable[[Draft, DataFrame], Any],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that commits ``process_batch(draft, batch_df)`` per micro-batch.

    On restart, Spark replays the last micro-batch unless its checkpoint marks it as complete. The
    commit metadata (``note``) records the last committed batch ID, which makes replays idempotent.
    All other metadata carries over from version to version.
    """
    store = Store(stream.sparkSession, output)
    checkpoint = f"{output}/_checkpoint"
    store.check_job(job)
    if store.version and not files.exists(store.spark, checkpoint):
        raise RuntimeError(
            f"{checkpoint} is missing, so the stream cannot tell where it stopped"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note.get("batch_id", -1):
            # Already committed, but the batch must still run fully to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit({**store.note, "job": job, "batch_id": batch_id}) as draft:
            process_batch(draft, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def _warn_of_hidden_files(spark: SparkSession, folder: str) -> None:
    """Warn about hidden files currently in the folder, which the stream will never read."""
    if files.glob_paths(spark, folder):
        report_skipped_files(read_lines(spark, folder), folder)


def _make_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # By default Spark skips files a week older than the newest, which would drop late data.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
