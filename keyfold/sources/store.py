"""Versioned job outputs with atomic commits.

A job writes its tables directly to the next numbered version of the output folder. The version is
committed by its ``_SUCCESS`` marker. Nothing is renamed, so commits are cheap on object stores::

    output/00000001/{totals, _manifest.json, _SUCCESS}
    output/00000002/{totals, quarantine, _manifest.json, _SUCCESS}

The manifest holds the commit metadata (``note``), which records the input the version covers. Data
and progress are committed together, so a restarted job processes its input exactly once.
Committed versions are immutable and never deleted. An output supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, xxhash64
from pyspark.sql.types import StructType

from keyfold.concurrency import SparkThreadPool
from keyfold.sources import files
from keyfold.sources.scratch import materialize

# Maximum number of parts per table before compaction is triggered.
MAX_PARTS = 16

# Lookups of a few keys use predicate pushdown to skip Parquet pages, so pages are kept small.
# Larger lookups scan the table, but filter before any shuffle if the key hashes fit in a broadcast.
ROWS_PER_PAGE = 512
MAX_SOUGHT_KEYS = 500
MAX_BROADCAST_KEYS = 4_000_000


@dataclass(frozen=True)
class Table:
    """A Parquet table in a job output. Tables with a ``key`` (never null) support upserts.

    Files are sorted to speed up lookups: by ``key``, or by ``index`` for append-only tables.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    index: tuple[str, ...] = ()

    @cached_property
    def row_type(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.row_type.names


class Store:
    """The tables of an output folder, at its latest version or at an earlier one."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        if not root:
            raise ValueError("an output folder is required")
        self.spark = spark
        self.root = root
        self.version = max(self.versions(), default=0) if version is None else version
        manifest = (
            self._manifest(self.version) if self.version else {"note": {}, "parts": {}}
        )
        self.note: dict[str, Any] = manifest["note"]
        self._parts: dict[str, list[str]] = manifest["parts"]

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        markers = files.glob_paths(self.spark, f"{self._version_pattern()}/_SUCCESS")
        return [int(marker.split("/")[-2]) for marker in markers]

    def path(self, name: str) -> str:
        """Return the path of an artifact in this version, such as a text report."""
        return self._resolve(self._part(name))

    def has(self, table: Table) -> bool:
        """Return whether anything has been written to the table."""
        return bool(self._parts.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        parts = self._parts.get(table.name, [])
        if not table.key or len(parts) < 2:
            return self._scan(table, parts)
        updates = self._scan(table, parts[1:])
        unchanged = self._scan(table, parts[:1]).join(
            updates, list(table.key), "left_anti"
        )
        return unchanged.unionByName(self._newest(table, parts[1:])).select(
            *table.columns
        )

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``: distinct values of the leading key or index columns.

        ``keys`` is evaluated more than once, so it should be materialized.
        """
        if not self.has(table):
            return self.read(table)
        return self._newest(
            table, self._parts[table.name], lambda df: _semi_join_keys(df, keys)
        )

    def candidates(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return a superset of :meth:`lookup`, applying only the filters that need no shuffle.

        Use this before a join on the keys, which drops the extra rows. Duplicate keys are allowed.
        """
        if not self.has(table):
            return self.read(table)
        return self._newest(
            table, self._parts[table.name], lambda df: _prefilter_by_keys(df, keys)
        )

    def with_stored(
        self, table: Table, df: DataFrame, column: str, alias: str
    ) -> DataFrame:
        """Add the stored value of ``column`` for each row's key as ``alias``, or null if absent."""
        existing = self.lookup(table, df.select(*table.key))
        values = existing.select(*table.key, col(column).alias(alias))
        return df.join(values, list(table.key), "left")

    def check_job(self, job: str) -> None:
        """Keep two different jobs from sharing an output folder by mistake."""
        if self.version and self.note["job"] != job:
            raise ValueError(
                f"{self.root} holds the output of another job: {self.note['job']}"
            )

    @contextmanager
    def commit(self, note: dict[str, Any], *, fresh: bool = False) -> Iterator["Draft"]:
        """Open the next version for writing and commit it if the block exits without error.

        The draft inherits this version's tables, or starts empty if ``fresh``. ``note`` is the
        commit metadata: the ``job`` name and any state the job needs to resume.
        """
        self.check_job(note["job"])
        version = self._free_version(RuntimeError)
        with files.new_folder(self.spark, f"{self.root}/{version:08d}", "_SUCCESS"):
            staging = files.pending_folder(self.spark, self.root)
            with staging as staging_dir, SparkThreadPool(self.spark) as pool:
                draft = Draft(self, version, note, staging_dir, pool)
                if fresh:
                    draft._parts.clear()
                yield draft
                draft._finish()
            self._free_version(FileExistsError)
            draft._publish()
        self.version, self.note, self._parts = draft.version, draft.note, draft._parts

    def _free_version(self, conflict_error: type[Exception]) -> int:
        """Return the next unused version number, raising if a later version has been committed."""
        version = self.version + 1
        while files.exists(self.spark, f"{self.root}/{version:08d}"):
            if files.exists(self.spark, f"{self.root}/{version:08d}/_SUCCESS"):
                raise conflict_error(
                    f"another writer has published version {version} of {self.root}"
                )
            version += 1
        return version

    def _newest(
        self,
        table: Table,
        parts: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read and filter the given parts, keeping the latest row per key for keyed tables."""
        if not table.key or len(parts) < 2:
            return row_filter(self._scan(table, parts))
        part_dfs = [
            self._scan(table, [part]).withColumn("_part_no", lit(part_no))
            for part_no, part in enumerate(parts)
        ]
        value_columns = [name for name in table.columns if name not in table.key]
        return (
            row_filter(reduce(DataFrame.unionByName, part_dfs))
            .groupBy(*table.key)
            .agg(*(max_by(name, "_part_no").alias(name) for name in value_columns))
        )

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], table.row_type).limit(0)
        paths = [files.literal(self._resolve(part)) for part in parts]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _manifest(self, version: int) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self.root}/{version:08d}/_manifest.json")

    def _version_pattern(self) -> str:
        return f"{files.literal(self.root)}/{'[0-9]' * 8}"

    def _part(self, name: str) -> str:
        return f"{self.version:08d}/{name}"

    def _resolve(self, part: str) -> str:
        return f"{self.root}/{part}"


class Draft(Store):
    """The next, uncommitted version of an output. Reads include the draft's own writes.

    Reads through ``base``, the previous version, do not.
    """

    def __init__(
        self,
        base: Store,
        version: int,
        note: dict[str, Any],
        staging_dir: str,
        pool: SparkThreadPool,
    ) -> None:
        super().__init__(base.spark, base.root, version=0)
        self.version = version
        self.note = note
        self._parts = dict(base._parts)
        self.base = base
        self._pending = staging_dir
        self._pool = pool
        self._side_writes: list[Future[Any]] = []

    def meanwhile(self, write_fn: Callable[..., Any], *args: Any) -> Future[Any]:
        """Run a write asynchronously. The version is committed only if the write succeeds."""
        self._side_writes.append(self._pool.submit(write_fn, *args))
        return self._side_writes[-1]

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse within this draft, without committing it."""
        return materialize(df, self.staging_path())

    def staging_path(self) -> str:
        """Return a unique path for temporary files scoped to this draft."""
        return f"{self._pending}/staged-{uuid.uuid4().hex}"

    def clear(self, table: Table) -> None:
        """Truncate the table as of this version."""
        self._parts[table.name] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.clear(table)
        return self.add(table, df)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows.

        Only ``df`` is written, as a new part of the table. It must have at most one row per key.
        """
        part = self._write(table, df, table.name)
        self._parts[table.name] = [*self._parts.get(table.name, []), part]
        if len(self._parts[table.name]) > MAX_PARTS:
            self._compact(table)
        return self._scan(table, [part])

    def accumulate(self, table: Table, deltas: DataFrame, column: str) -> DataFrame:
        """Increment the stored ``column`` by one delta per key, starting from zero for new keys."""
        if not self.has(table):
            return self.add(table, deltas)
        joined = self.with_stored(table, self.stage(deltas), column, "_stored")
        total = col(column) + coalesce("_stored", lit(0))
        return self.add(table, joined.withColumn(column, total))

    def _compact(self, table: Table) -> None:
        """Compact the newest parts, skipping old parts larger than all later parts combined."""
        parts = self._parts[table.name]
        sizes = [
            files.get_size_bytes(self.spark, self._resolve(part)) for part in parts
        ]
        start = 0
        while start < len(parts) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted = self._write(
            table, self._newest(table, parts[start:]), f"{table.name}.merged"
        )
        self._parts[table.name] = [*parts[:start], compacted]

    def _finish(self) -> None:
        for future in self._side_writes:
            future.result()
        manifest = {"note": self.note, "parts": self._parts}
        files.write_json(self.spark, self.path("_manifest.json"), manifest)

    def _publish(self) -> None:
        files.write_bytes(self.spark, self.path("_SUCCESS"), b"")

    def _write(self, table: Table, df: DataFrame, name: str) -> str:
        df, options = df.to(table.row_type), {}
        if sort_columns := table.key or table.index:
            df = df.sortWithinPartitions(*sort_columns)
            options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
        df.write.options(**options).parquet(self.path(name))
        return self._part(name)


def _semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys``, filtering as early as the number of keys allows."""
    return _prefilter_by_keys(df, keys).join(keys, keys.columns, "semi")


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` by ``keys`` without a shuffle. Non-matching rows may remain."""
    n_keys = keys.count()
    if n_keys <= MAX_SOUGHT_KEYS:
        key_rows = keys.collect()
        for name in keys.columns:
            values = list({row[name] for row in key_rows} - {None})
            # Parquet skips pages per value for short IN lists, but only by min/max for long ones.
            predicates = (
                col(name).isin(values[i : i + 10]) for i in range(0, len(values), 10)
            )
            df = df.filter(reduce(or_, predicates, lit(False)))
    elif n_keys <= MAX_BROADCAST_KEYS:
        hashes = keys.select(xxhash64(*keys.columns).alias("_hash"))
        df = df.join(broadcast(hashes), xxhash64(*keys.columns) == col("_hash"), "semi")
    return df
