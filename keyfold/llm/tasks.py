"""Executor task utilities: package distribution, Arrow batching and file system access."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from keyfold.sources import files
from keyfold.sources.scratch import make_scratch_folder

Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "keyfold-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    submitted_as_archive = not package_dir.is_dir()
    if submitted_as_archive or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_scratch_folder(spark)}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to executors and apply ``func`` to each partition's Arrow batches."""

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split binary values into slices of about ``max_bytes``; each may exceed it by one value."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that all rows for a key are in the same batch.

    The caller must bound the number of rows per key.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Spark-style URI to an Arrow file system and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        local_path = path.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), str(Path(local_path).absolute())
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )
