"""The ``warc`` data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

The reader packs small files into partitions and splits large ones that have a sidecar index of
record offsets, which the writer produces. Predicates on header columns are pushed down, so the scan
skips the payloads of filtered-out records. It skips all payloads if the schema does not need them.

Spark 4.1 retains the predicates last pushed into a Python source and also applies them to every
other query on the same loaded DataFrame. Pushdown is therefore opt-in, and only safe for a load
that is always filtered the same way. :func:`read_warc` guarantees this and enables it.
"""

import io
import operator
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyfold.llm.tasks import Batches, resolve_file_system, ship_package
from keyfold.llm.warc import records

# Maps columns to headers. Any other column ``some_name`` maps to the header ``Some-Name``.
COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMNS = (*COLUMN_TO_HEADER, "headers", "file", "payload")

PARTITION_BYTES = 128 * 2**20
OFFSET_INTERVAL_BYTES = 2**20
OFFSETS_SUFFIX = ".offsets"

_TYPES = {
    "content_length": "bigint",
    "headers": "map<string, string>",
    "block": "binary",
    "payload": "binary",
}
_NON_HEADER_COLUMNS = {"headers", "file", "block", "payload"}
_BATCH_BYTES, _ROW_BYTES = 4 * 2**20, 512

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

Headers = dict[str, str]


def register(spark: SparkSession) -> None:
    """Register the data source in a session and enable filter pushdown for Python sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = COLUMNS,
    where: Column | str = "true",
) -> DataFrame:
    """Read one row per record from a file, or the ``.warc`` and ``.warc.gz`` files under a folder.

    ``where`` is pushed down to the scan. Request only the ``columns`` you need, as Spark does not
    prune columns for Python sources; ``block`` and any header are available besides ``COLUMNS``.
    Missing headers are null. Payloads that are read are verified against their SHA-1 header, and a
    corrupt file fails the read. The result is empty if there are no files.
    """
    register(spark)
    options = {
        "partitionBytes": spark._jconf.filesMaxPartitionBytes(),
        "pushdown": True,
    }
    scan = (
        spark.read.format("warc").schema(_schema(columns)).options(**options).load(path)
    )
    # Pushdown barrier: Spark does not push later filters past one it considers non-deterministic.
    return scan.where(where).where(spark_partition_id() >= 0)


def write_warc(df: DataFrame, folder: str) -> None:
    """Append one record per row to a folder, from header columns and ``block``, omitting nulls."""
    register(df.sparkSession)
    df.write.format("warc").mode("append").save(folder)


class WarcSource(ds.DataSource):
    """WARC data source. Options: ``path`` and, for reads, ``partitionBytes`` and ``pushdown``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return WarcReader(self.options["path"], schema, partition_bytes, pushdown)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use mode('append')")
        return WarcWriter(self.options["path"])


@dataclass(frozen=True)
class FileRangePartition:
    """A file split: a byte range that is aligned to indexed record offsets when read."""

    path: str
    start: int
    end: int
    size: int


class WarcReader(ds.DataSourceReader):
    """Plans the partitions of a scan, and reads each one."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, pushdown: bool
    ) -> None:
        self._path = path
        self._partition_bytes = partition_bytes
        self._pushdown = pushdown
        self._schema = to_arrow_schema(schema)
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [f for f in filters if self._pushdown and _is_header_filter(f)]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[ds.InputPartition]:
        groups, group_bytes = [[]], 0
        for split in self._ranges():
            if (
                groups[-1]
                and group_bytes + split.end - split.start > self._partition_bytes
            ):
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.end - split.start
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Batches:
        filesystem, _ = resolve_file_system(self._path)
        rows, n_bytes = [], 0
        for row, size in chain.from_iterable(
            self._rows(filesystem, s) for s in partition.value
        ):
            rows.append(row)
            if (n_bytes := n_bytes + size) >= _BATCH_BYTES:
                yield self._batch(rows)
                rows, n_bytes = [], 0
        if rows:
            yield self._batch(rows)

    def _ranges(self) -> Iterator[FileRangePartition]:
        filesystem, root = resolve_file_system(self._path)
        infos = [
            filesystem.get_file_info(root),
            filesystem.get_file_info(root + OFFSETS_SUFFIX),
        ]
        if not infos[0].is_file:
            infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {info.path: info.size for info in infos if info.is_file}
        for path, size in sorted(sizes.items()):
            is_hidden = fnmatchcase(path.removeprefix(root), "*/[._]*")
            if path == root or (path.endswith((".warc", ".warc.gz")) and not is_hidden):
                split_bytes = (
                    self._partition_bytes
                    if path + OFFSETS_SUFFIX in sizes
                    else size or 1
                )
                for start in range(0, size, split_bytes):
                    yield FileRangePartition(
                        path, start, min(start + split_bytes, size), size
                    )

    def _rows(
        self, filesystem: fs.FileSystem, split: FileRangePartition
    ) -> Iterator[tuple[list, int]]:
        """Yield the values and estimated byte size of each record that passes the filters."""
        names = self._schema.names
        getters = [
            None if name in _NON_HEADER_COLUMNS else _make_header_getter(name)
            for name in names
        ]
        with io.BufferedReader(filesystem.open_input_file(split.path), 2**18) as file:
            reader = records.RecordReader(file, *_get_record_bounds(filesystem, split))
            try:
                for headers in reader:
                    if not all(_evaluate_filter(f, headers) for f in self._filters):
                        continue
                    block = (
                        reader.block()
                        if "block" in names or "payload" in names
                        else b""
                    )
                    extra_values = {
                        "headers": headers,
                        "file": split.path,
                        "block": block,
                    }
                    if "payload" in names:
                        extra_values["payload"] = _extract_verified_payload(
                            headers, block
                        )
                    fields = zip(names, getters, strict=True)
                    row = [
                        get(headers) if get else extra_values[name]
                        for name, get in fields
                    ]
                    yield row, len(block) + _ROW_BYTES
            except records.MalformedWarcError as error:
                raise records.MalformedWarcError(f"{split.path}: {error}") from error

    def _batch(self, rows: list[list]) -> pa.RecordBatch:
        return pa.record_batch(
            [*map(list, zip(*rows, strict=True))], schema=self._schema
        )


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The name a task's output file gets on commit, or ``None`` if the task had no rows."""

    name: str | None


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes to hidden staging files and renames those of successful task attempts on commit."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def write(self, iterator: Batches) -> WarcCommitMessage:
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if (first_row := next(rows, None)) is None:
            return WarcCommitMessage(None)
        filesystem, root = resolve_file_system(self._folder)
        filesystem.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        offsets = [0]
        size = 0
        with filesystem.open_output_stream(f"{root}/_{name}", None, 2**20) as file:
            for row in chain([first_row], rows):
                if size - offsets[-1] >= OFFSET_INTERVAL_BYTES:
                    offsets.append(size)
                columns = (
                    c
                    for c in row
                    if c not in _NON_HEADER_COLUMNS and c != "content_length"
                )
                headers = {
                    _get_header_name(c): str(row[c])
                    for c in columns
                    if row[c] is not None
                }
                size += file.write(records.pack(headers, row["block"] or b""))
        with filesystem.open_output_stream(f"{root}/{name}{OFFSETS_SUFFIX}") as file:
            file.write("".join(f"{offset}\n" for offset in offsets).encode())
        return WarcCommitMessage(name)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = resolve_file_system(self._folder)
        filesystem.create_dir(root)
        for name in filter(None, (message.name for message in messages)):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` {_TYPES.get(name, 'string')}" for name in columns)


def _get_header_name(column: str) -> str:
    return COLUMN_TO_HEADER.get(column) or column.replace("_", "-").title()


def _make_header_getter(column: str) -> Callable[[Headers], Any]:
    if column == "content_length":
        return lambda headers: int(headers["content-length"])
    return operator.methodcaller("get", _get_header_name(column).lower())


def _is_header_filter(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_filter(predicate.child)
    supported = type(predicate) in (
        *_COMPARISONS,
        ds.In,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return supported and predicate.attribute[0] not in _NON_HEADER_COLUMNS


def _evaluate_filter(predicate: ds.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, treating a missing header as null."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _make_header_getter(predicate.attribute[0])(headers)
    match predicate:
        case ds.IsNull() | ds.IsNotNull():
            return (value is None) == isinstance(predicate, ds.IsNull)
        case ds.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case ds.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _get_record_bounds(
    filesystem: fs.FileSystem, split: FileRangePartition
) -> tuple[int, int]:
    if (split.start, split.end) == (0, split.size):
        return 0, split.size
    with filesystem.open_input_stream(split.path + OFFSETS_SUFFIX) as index_file:
        offsets = [*map(int, index_file.read().split()), split.size]
    return (
        offsets[bisect_left(offsets, split.start)],
        offsets[bisect_left(offsets, split.end)],
    )


def _extract_verified_payload(headers: Headers, block: bytes) -> bytes:
    """Extract the payload, verifying it only if the digest is known to cover these exact bytes."""
    payload = records.extract_payload(headers, block)
    expected = headers.get("warc-payload-digest", "")
    is_partial = headers.get("warc-type") == "revisit" or bool(
        headers.keys() & {"warc-truncated", "warc-segment-number"}
    )
    is_verifiable = expected.startswith("sha1:") and not is_partial
    if is_verifiable and expected != (actual := records.digest(payload)):
        is_chunked = b"chunked" in block[: len(block) - len(payload)].lower()
        if len(expected) == len(actual) and not is_chunked:
            raise records.MalformedWarcError(
                f"{headers.get('warc-record-id')} fails its digest"
            )
    return payload
