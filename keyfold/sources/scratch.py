"""Work space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from keyfold.session import overriding
from keyfold.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = files.make_application_folder(
            spark, f"file:{tempfile.gettempdir()}", "keyfold"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, to be deleted when the application exits."""
    return files.make_application_folder(spark, get_shared_folder(spark), "keyfold")


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, in a scratch folder by default, and read it back.

    This truncates the lineage, freezes the values of non-deterministic columns, and gives Spark
    accurate size statistics for choosing join strategies.
    """
    spark = frame.sparkSession
    path = path or f"{make_scratch_folder(spark)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(files.literal(path))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes.

    Otherwise shuffle files remain until the next full garbage collection, so a multi-step job
    keeps the files from every step on disk at once.
    """
    return overriding(spark, SHUFFLE_CLEANUP_SETTING, True)
