"""Shared helpers for text file jobs: validation, quarantine and exactly-once output."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyfold.concurrency import map_concurrently
from keyfold.sources import files
from keyfold.sources.layouts import Layout
from keyfold.sources.store import Draft, Store, Table
from keyfold.sources.text import (
    fingerprint,
    list_files,
    read_lines,
    report_skipped_files,
    with_position,
)

QUARANTINE = Table(
    "quarantine", "feed string, file_path string, reason string, raw_line string"
)
APPLIED_FILES = Table("applied_files", "file string")

# Per-feed columns to keep alongside the parsed fields: ``position``, ``file_name``, ``raw_line``.
ExtraColumns = Mapping[Layout, Sequence[str]]


class MalformedInputError(ValueError):
    """Raised in strict mode when input lines do not match their layout."""


def validate_feeds(
    draft: Draft,
    feeds: Mapping[Layout, DataFrame],
    strict: bool,
    extras: ExtraColumns | None = None,
    skipped: Sequence[tuple[str, str]] = (),
) -> list[DataFrame]:
    """Scan each feed once, quarantine invalid lines and return the parsed valid records.

    The (feed, file) pairs in ``skipped`` are also recorded in the quarantine. With ``strict``, any
    quarantined row fails the job before anything is published.
    """

    def validate_feed(layout: Layout) -> tuple[DataFrame, DataFrame]:
        extra_columns = (extras or {}).get(layout, ())
        lines = (
            with_position(feeds[layout])
            if {*extra_columns} - {"raw_line"}
            else feeds[layout]
        )
        return layout.sort_out(lines, draft.staging_path(), extra_columns)

    valid_dfs, invalid_dfs = zip(
        *map_concurrently(draft.spark, validate_feed, feeds), strict=True
    )
    rejected = reduce(
        DataFrame.union, (df.select(QUARANTINE.columns) for df in invalid_dfs)
    )
    if skipped_rows := [(feed, file, "skipped_file", None) for feed, file in skipped]:
        rejected = rejected.union(
            draft.spark.createDataFrame(skipped_rows, QUARANTINE.schema)
        )
    quarantined = draft.meanwhile(draft.add, QUARANTINE, rejected)
    if strict and (example := quarantined.result().first()):
        raise MalformedInputError(
            f"{quarantined.result().count()} malformed line(s), such as this one in "
            f"{example.file_path} ({example.reason}): {example.raw_line!r}"
        )
    return list(valid_dfs)


def publish_if_changed(
    spark: SparkSession,
    job: str,
    inputs: Mapping[Layout, str],
    output: str,
    write: Callable[[Draft], Any],
    **settings: Any,
) -> Store:
    """Publish ``write(draft)`` as a new full snapshot of ``output``.

    This is a no-op if the latest version was built from the same files, layouts and settings.
    """
    if not inputs or not all(inputs.values()):
        raise ValueError("an input path is required")
    store = Store(spark, output)
    metadata = {
        "job": job,
        "inputs": [
            {"path": path, "layout": repr(layout)} for layout, path in inputs.items()
        ],
        "fingerprint": fingerprint(spark, list(inputs.values())),
        **settings,
    }
    if store.note != metadata:
        with store.commit(metadata, fresh=True) as draft:
            write(draft)
    return store


def run_report(
    spark: SparkSession,
    job: str,
    inputs: Mapping[Layout, str],
    output: str,
    write: Callable[..., Any],
    *,
    strict: bool,
    extras: ExtraColumns | None = None,
    **settings: Any,
) -> Store:
    """Read and validate each input, then publish ``write(draft, *valid_dfs)`` idempotently."""

    def validate_and_write(draft: Draft) -> None:
        feeds = {layout: read_lines(spark, path) for layout, path in inputs.items()}
        skipped = [
            (layout.feed, file)
            for layout, path in inputs.items()
            for file in report_skipped_files(feeds[layout], path)
        ]
        write(draft, *validate_feeds(draft, feeds, strict, extras, skipped))

    return publish_if_changed(
        spark, job, inputs, output, validate_and_write, strict=strict, **settings
    )


def initialize_table(store: Store, job: str, write: Callable[[Draft], Any]) -> Store:
    """Publish ``write(draft)`` as the store's initial version if no version exists yet."""
    store.check_job(job)
    if not store.version:
        with store.commit({"job": job}) as draft:
            write(draft)
    return store


def apply_new_files(
    store: Store,
    job: str,
    inputs: Mapping[Layout, str],
    merge: Callable[..., Any],
    *,
    strict: bool,
    max_files: int | None,
    extras: ExtraColumns | None = None,
) -> Store:
    """Publish ``merge(draft, *valid_dfs)`` for files that have not been processed yet.

    Processes up to ``max_files`` new files per feed in name order, leaving the rest for later runs.
    Files are tracked by path, so each must be complete when it appears and immutable afterwards.
    Prefix in-progress files with ``_`` or ``.`` to exclude them.
    """
    if max_files is not None and max_files < 1:
        raise ValueError(f"max_files must be at least 1, got {max_files}")
    store.check_job(job)
    if "files" in store.note:
        _migrate_applied_files(store)
    new_files = {
        layout: _list_new_files(store, path, max_files)
        for layout, path in inputs.items()
    }
    if batch_files := [file for paths in new_files.values() for file in paths]:
        feeds = {
            layout: read_lines(store.spark, [*map(files.literal, new_files[layout])])
            for layout in inputs
        }
        with store.commit({"job": job}) as draft:
            draft.meanwhile(
                draft.add,
                APPLIED_FILES,
                _create_files_df(store.spark, batch_files).coalesce(1),
            )
            merge(draft, *validate_feeds(draft, feeds, strict, extras))
    return store


def _migrate_applied_files(store: Store) -> None:
    """Migrate the legacy file list from the manifest to the ``applied_files`` table."""
    with store.commit({"job": store.note["job"]}) as draft:
        draft.add(APPLIED_FILES, _create_files_df(store.spark, store.note["files"]))


def _list_new_files(store: Store, path: str, max_files: int | None) -> list[str]:
    all_files = _create_files_df(store.spark, list_files(store.spark, path))
    new_files = all_files.join(store.read(APPLIED_FILES), "file", "left_anti")
    batch_files = (
        new_files.orderBy("file_no").limit(max_files) if max_files else new_files
    )
    return [file for _, file in sorted(batch_files.select("file_no", "file").collect())]


def _create_files_df(spark: SparkSession, paths: list[str]) -> DataFrame:
    columns = {
        "file_no": pa.arange(0, len(paths)),
        "file": pa.array(paths, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))
