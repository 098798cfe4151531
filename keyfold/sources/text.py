"""Read text files as lines annotated with their source file and position.

A file too large for a single writer may arrive as a ``file_name=<name>`` folder of numbered part
files, as written by Spark's ``partitionBy("file_name")``. That folder is read as one logical file.
"""

import logging
import re
from fnmatch import fnmatchcase
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from keyfold.functions.text import BYTE_ORDER_MARK
from keyfold.sources import files
from keyfold.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_BROADCAST_FILES = 1_000_000

_PART_FILE_PATTERN = re.compile(
    r"(?P<folder>.*/file_name=(?P<name>[^/]*))/part-(?P<part_no>\d+)[^/]*"
)

# Metadata files that Spark and Hadoop write alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


class _SourceFile(NamedTuple):
    """A physical file. Sorts in read order by decoded name, since part file paths escape it."""

    folder: str
    file_name: str
    file: str
    part_no: int
    uri: str


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files, folders or globs as ``file_path``, ``split_start`` and ``raw_line``."""
    return as_lines(spark.read.option("recursiveFileLookup", True).text(path))


def as_lines(df: DataFrame) -> DataFrame:
    """Project a batch or streaming text scan to the schema of :func:`read_lines`."""
    return df.select(
        input_file_name().alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``position`` to :func:`read_lines` output. Call before any shuffle.

    ``position`` sorts by folder, file name and line order, regardless of how Spark splits the
    files. It needs no shuffle or extra scan; use it wherever "first" or "last" matters.
    """
    split = struct("_file.file_no", "_file.part_no", "split_start")
    position = struct(split.alias("split"), col("_row_id").alias("row_id"))
    return (
        lines.withColumn("_row_id", monotonically_increasing_id())
        .join(_build_file_listing(lines), "file_path", "left")
        .select(*lines.columns, "file_name", position.alias("position"))
    )


def number_lines(lines: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Add a 1-based ``line_no`` per file from ``position``, without shuffling a file to one task.

    A line's number is its index within its split plus the line counts of the file's earlier splits.
    The lines are materialized first, as a second scan might be split differently. For a subset of
    materialized lines, pass the same scan's ``splits`` (``split``, ``n_lines``, ``first_row_id``).
    """
    if splits is None:
        lines = materialize(lines)
        splits = lines.groupBy("position.split").agg(
            F.count("*").alias("n_lines"),
            F.min("position.row_id").alias("first_row_id"),
        )
    file_window = Window.partitionBy("split.file_no").orderBy("split")
    # Materialize so that Spark sees how small the table is (one row per split) and broadcasts it.
    offsets = materialize(
        splits.withColumn(
            "lines_before", F.sum("n_lines").over(file_window) - col("n_lines")
        )
    )
    line_no = col("lines_before") + col("position.row_id") - col("first_row_id") + 1
    return lines.join(offsets, col("position.split") == col("split"), "left").select(
        *lines.columns, line_no.alias("line_no")
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the paths of the text files at a file, folder or glob, in name order."""
    lines = read_lines(spark, path)
    report_skipped_files(lines, path)
    return list(dict.fromkeys(source.file for source in _list_source_files(lines)))


def report_skipped_files(lines: DataFrame, path: str) -> list[str]:
    """Log and return the hidden paths (``_`` or ``.`` prefix) that :func:`read_lines` skipped."""
    spark = lines.sparkSession
    path = files.absolute(lines.sparkSession, path)
    parent, _, basename = path.rpartition("/")
    siblings = files.glob_paths(spark, f"{parent}/[_.]*")
    hidden = [
        entry for entry in siblings if fnmatchcase(entry.rpartition("/")[2], basename)
    ]
    max_depth = max((_path_depth(uri) for uri in lines.inputFiles()), default=0)
    for depth in range(max(max_depth - _path_depth(path), 1)):
        hidden += files.glob_paths(spark, f"{path}{'/*' * depth}/[_.]*")
    skipped = [
        entry
        for entry in hidden
        if not _METADATA_FILE_PATTERN.fullmatch(entry.rpartition("/")[2])
    ]
    if skipped:
        logger.warning(
            "%d hidden file(s) are not read, such as %s", len(skipped), skipped[0]
        )
    return skipped


def fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """Return a digest of file paths, sizes and modification times, without reading any content."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = listing.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def write_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines (``file_name``, ``seq``, ``raw_line``) back to text files.

    Each file is written as parallel part files, so a huge file does not bottleneck on one task.
    """
    line = col("raw_line")
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    # Readers strip a BOM at the start of a part file, so add another to preserve the line's own.
    escaped_line = when(
        is_first_in_partition & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    ).otherwise(line)
    (
        lines.repartitionByRange("file_name", "seq")
        .sortWithinPartitions("file_name", "seq")
        .select("file_name", escaped_line.alias("raw_line"))
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def _build_file_listing(lines: DataFrame) -> DataFrame:
    """Build a lookup table of physical files, so paths are decoded per file instead of per line."""
    sources = _list_source_files(lines)
    file_numbers = {
        file: i for i, file in enumerate(dict.fromkeys(s.file for s in sources))
    }
    columns = {
        "file_path": [source.uri for source in sources],
        "file_name": [source.file_name for source in sources],
        "file_no": [file_numbers[source.file] for source in sources],
        "part_no": range(len(sources)),
    }
    schema = "file_path string, file_name string, file_no int, part_no int"
    listing = lines.sparkSession.createDataFrame(pa.table(columns), schema).select(
        "file_path", "file_name", struct("file_no", "part_no").alias("_file")
    )
    return broadcast(listing) if len(sources) <= MAX_BROADCAST_FILES else listing


def _list_source_files(lines: DataFrame) -> list[_SourceFile]:
    """List the physical input files of ``lines`` in read order."""
    sources = []
    for uri in lines.inputFiles():
        path = unquote(uri)
        if match := _PART_FILE_PATTERN.fullmatch(path):
            file = match["folder"]
            name = unquote(match["name"])
            part_no = int(match["part_no"])
        else:
            file = path
            name = path.rpartition("/")[2]
            part_no = 0
        sources.append(_SourceFile(file.rpartition("/")[0], name, file, part_no, uri))
    return sorted(sources)


def _path_depth(uri: str) -> int:
    return len(re.findall("/+", uri))
