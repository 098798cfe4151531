"""An incremental suffix index that ingests batches of documents without a full rebuild.

It uses the logarithmic method (Bentley and Saxe, 1980). Each batch gets its own sparse suffix
array, which is merge-scanned against the stored *levels* for suffixes with a long common prefix and
then becomes a level itself. Levels of similar size are compacted, so both the number of levels and
the number of times a suffix is rewritten are logarithmic.

All arrays are bucketed and sorted by ``head`` with the same bucket count. Only the new batch is
shuffled: scans and merges read bucket by bucket.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_if, isnotnull, lit

from keyfold.llm.documents import document_key, utf8_bytes
from keyfold.llm.suffixes.arrays import POSITION_SCHEMA, RUN_SCHEMA, sorted_runs
from keyfold.llm.tasks import map_batches
from keyfold.session import overriding
from keyfold.sources import files
from keyfold.sources.scratch import materialize, eager_shuffle_cleanup

MIN_REPEAT_BYTES = 200

# A level is compacted with the newer levels unless it exceeds their total size by this factor.
LEVEL_RATIO = 1.5

_AUTO_BUCKETED_SCAN_CONF = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
_POSITION_COLUMNS = ["doc_id", "text_hash", "position", "before", "after"]


class Level(NamedTuple):
    """A stored suffix array: its folder relative to the index root, and its suffix count."""

    folder: str
    n_suffixes: int


class SuffixIndex:
    """A suffix index stored in ``folder``, created by the first batch. Allows one writer at a time.

    ``min_repeat_bytes`` and ``n_buckets`` are fixed by the first batch. ``n_buckets`` defaults to
    the session's shuffle partition count; choose it for the expected final size of the corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_repeat_bytes: int = MIN_REPEAT_BYTES,
        n_buckets: int | None = None,
    ) -> None:
        if min_repeat_bytes < 1:
            raise ValueError(
                f"min_repeat_bytes must be positive, got {min_repeat_bytes}"
            )
        self.spark = spark
        self.folder = files.absolute(spark, folder)
        if files.literal(self.folder) != self.folder:
            raise ValueError(
                f"Spark cannot keep tables in a folder named like a glob: {folder}"
            )
        manifests = files.glob_paths(spark, self._path("index-*.json"))
        state = files.read_json(spark, manifests[-1]) if manifests else {}
        self.min_repeat_bytes: int = state.get("min_repeat_bytes", min_repeat_bytes)
        if self.min_repeat_bytes != min_repeat_bytes:
            raise ValueError(
                f"{folder} indexes repeats of {self.min_repeat_bytes} bytes"
            )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.n_buckets: int = state.get("n_buckets", n_buckets or shuffle_partitions)
        self.levels = [Level(*level) for level in state.get("levels", [])]
        self._matches: dict[str, str] = state.get("matches", {})
        self._own = files.FolderManager(spark)

    def add(self, batch_name: str, docs: DataFrame) -> None:
        """Index a batch, recording matches within it and against all earlier batches.

        The operation is atomic and idempotent: a ``batch_name`` that is already indexed is skipped,
        so an interrupted job can safely be rerun.
        """
        if batch_name in self._matches:
            return
        texts = docs.select(document_key(), utf8_bytes().alias("text")).select(
            "key.*", "text"
        )
        runs = map_batches(
            texts, partial(sorted_runs, window=self.min_repeat_bytes), RUN_SCHEMA
        )
        staging = files.pending_folder(self.spark, self.folder)
        with eager_shuffle_cleanup(self.spark), staging as staging_folder:
            runs = materialize(runs, f"{staging_folder}/runs")
            suffixes = runs.filter(isnotnull("head")).repartition(
                self.n_buckets, "head"
            )
            new_level = self._store(suffixes)
            matches_folder = self._scan(new_level, runs.filter("matched"))

        levels = list(self.levels)
        to_compact = [new_level]
        while levels and levels[-1].n_suffixes <= LEVEL_RATIO * sum(
            n for _, n in to_compact
        ):
            to_compact.append(levels.pop())
        if len(to_compact) > 1:
            with self._reading(to_compact) as level_dfs:
                new_level = self._store(reduce(DataFrame.unionByName, level_dfs))
        self._commit(
            [*levels, new_level], {**self._matches, batch_name: matches_folder}
        )
        for obsolete_level in set(to_compact) - {new_level}:
            self._own.discard(self._path(obsolete_level.folder))

    def matches(self) -> DataFrame:
        """Return every position, across all batches, whose suffix shares its head with another.

        If ``before`` is null, the ``after`` bytes starting at ``position`` are a known repeat.
        """
        if not self._matches:
            return self.spark.createDataFrame([], POSITION_SCHEMA)
        paths = map(self._path, self._matches.values())
        return self.spark.read.schema(POSITION_SCHEMA).parquet(*paths)

    def _scan(self, new_level: Level, run_matches: DataFrame) -> str:
        """Merge-scan the new and existing levels, write the new matches and return their folder."""
        head_window = Window.partitionBy("head")
        folder = self._new_folder("matches")
        with self._reading([new_level, *self.levels]) as level_dfs:
            tagged_dfs = [
                df.withColumn("is_old", lit(i > 0)) for i, df in enumerate(level_dfs)
            ]
            # Matches between existing suffixes were already recorded by an earlier scan.
            new_matches = (
                reduce(DataFrame.unionByName, tagged_dfs)
                .withColumn("n_all", count("*").over(head_window))
                .withColumn("n_old", count_if("is_old").over(head_window))
                .filter("n_all > 1 AND NOT matched AND (NOT is_old OR n_old = 1)")
            )
            positions = new_matches.select(_POSITION_COLUMNS).unionByName(
                run_matches.select(_POSITION_COLUMNS)
            )
            positions.write.mode("append").parquet(self._path(folder))
        return folder

    def _store(self, suffixes: DataFrame) -> Level:
        """Write suffixes as a new level. They must already be partitioned to match the buckets."""
        folder = self._new_folder("level")
        with self._as_table(folder) as table_name:
            suffixes.write.insertInto(table_name)
            return Level(folder, self.spark.table(table_name).count())

    @contextmanager
    def _reading(self, levels: Sequence[Level]) -> Iterator[list[DataFrame]]:
        with ExitStack() as stack, overriding(
            self.spark, _AUTO_BUCKETED_SCAN_CONF, False
        ):
            table_names = [
                stack.enter_context(self._as_table(level.folder)) for level in levels
            ]
            yield [self.spark.table(name) for name in table_names]

    @contextmanager
    def _as_table(self, folder: str) -> Iterator[str]:
        """Temporarily register a level as a bucketed external table. Dropping it keeps the files."""
        table_name = f"keyfold_suffixes_{uuid.uuid4().hex}"
        location = self._path(folder).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({RUN_SCHEMA}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self.n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _commit(self, levels: list[Level], matches: dict[str, str]) -> None:
        state = {
            "min_repeat_bytes": self.min_repeat_bytes,
            "n_buckets": self.n_buckets,
            "levels": levels,
            "matches": matches,
        }
        with files.pending_folder(self.spark, self.folder) as staging_folder:
            files.write_json(self.spark, f"{staging_folder}/index.json", state)
            manifest_path = self._path(f"index-{len(matches):08d}.json")
            files.move(self.spark, f"{staging_folder}/index.json", manifest_path)
        self.levels, self._matches = levels, matches

    def _new_folder(self, prefix: str) -> str:
        return self._own.make(self.folder, prefix).rpartition("/")[2]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
