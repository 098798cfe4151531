from pathlib import Path
from types import SimpleNamespace

import pytest

from keyfold.sources import scratch
from keyfold.sources import store as store_module
from keyfold.sources.store import Store, Table
from tests.helpers import collect_rows, list_visible_files

TOTALS_TABLE = Table("totals", "key string, total bigint", key=("key",))
LOG_TABLE = Table("log", "key string, total bigint")
COMMIT_METADATA = {"job": "test"}


def add(store, table, *records):
    with store.commit(COMMIT_METADATA) as draft:
        draft.add(table, store.spark.createDataFrame(records, table.schema))


def test_unwritten_table_reads_as_empty(spark, output):
    df = Store(spark, output).read(TOTALS_TABLE)
    assert df.dtypes == [("key", "string"), ("total", "bigint")]
    assert df.collect() == []


def test_upserts_keyed_tables_and_appends_to_unkeyed_tables(spark, tmp_path):
    output = f"{tmp_path}/odd [name]*"
    store = Store(spark, output)
    for table in (TOTALS_TABLE, LOG_TABLE):
        add(store, table, ("a", 1), ("b", 2))
        add(store, table, ("b", 3), ("c", 4))
        add(store, table, ("c", None))
    reopened_store = Store(spark, output)
    assert collect_rows(reopened_store.read(TOTALS_TABLE)) == [
        ("a", 1),
        ("b", 3),
        ("c", None),
    ]
    assert reopened_store.read(LOG_TABLE).count() == 5
    keys_df = spark.createDataFrame([("b",), ("b",), ("z",)], "key string")
    assert collect_rows(reopened_store.lookup(TOTALS_TABLE, keys_df)) == [("b", 3)]
    assert collect_rows(Store(spark, output, version=1).read(TOTALS_TABLE)) == [
        ("a", 1),
        ("b", 2),
    ]


def get_input_dirs(df):
    return {"/".join(Path(uri).parent.parts[-2:]) for uri in df.inputFiles()}


def test_totals_accumulate_across_full_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = Store(spark, output)
    for key in "abcd":
        with store.commit(COMMIT_METADATA) as draft:
            increments_df = spark.createDataFrame(
                [("all", 2**31), (key, 1)], TOTALS_TABLE.schema
            )
            draft.accumulate(TOTALS_TABLE, increments_df, "total")
    assert collect_rows(store.read(TOTALS_TABLE)) == [
        ("a", 1),
        ("all", 2**33),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]
    assert get_input_dirs(store.read(TOTALS_TABLE)) == {
        "00000003/totals.merged",
        "00000004/totals",
    }


def test_small_upserts_do_not_rewrite_large_table(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = Store(spark, output)
    add(store, TOTALS_TABLE, *((str(n), n) for n in range(20_000)))
    add(store, TOTALS_TABLE, ("1", -1), ("2", -1))
    add(store, TOTALS_TABLE, ("2", -2))
    assert get_input_dirs(store.read(TOTALS_TABLE)) == {
        "00000001/totals",
        "00000003/totals.merged",
    }
    assert collect_rows(store.read(TOTALS_TABLE).filter("total < 4")) == [
        ("0", 0),
        ("1", -1),
        ("2", -2),
        ("3", 3),
    ]


@pytest.mark.parametrize("on_the_side", [False, True])
def test_failed_commit_is_rolled_back(spark, output, on_the_side):
    def raise_disk_full():
        raise OSError("disk full")

    store = Store(spark, output)
    add(store, TOTALS_TABLE, ("a", 1))
    with pytest.raises(OSError, match="disk full"), store.commit(
        COMMIT_METADATA
    ) as draft:
        draft.add(TOTALS_TABLE, spark.createDataFrame([("a", 2)], TOTALS_TABLE.schema))
        assert collect_rows(draft.read(TOTALS_TABLE)) == [("a", 2)]
        if on_the_side:
            draft.meanwhile(raise_disk_full)
        else:
            raise_disk_full()
    assert list_visible_files(output) == ["00000001"]
    assert collect_rows(store.read(TOTALS_TABLE)) == [("a", 1)]


def test_orphaned_directories_are_ignored_but_not_deleted(spark, output):
    add(Store(spark, output), TOTALS_TABLE, ("a", 1))
    for orphaned_dir in ("_pending-killed", "00000002/totals"):
        Path(output, orphaned_dir).mkdir(parents=True)
    store = Store(spark, output)
    add(store, TOTALS_TABLE, ("b", 2))
    assert store.versions() == [1, 3]
    assert collect_rows(store.read(TOTALS_TABLE)) == [("a", 1), ("b", 2)]
    assert list_visible_files(output) == [
        "00000001",
        "00000002",
        "00000003",
        "_pending-killed",
    ]


def test_rejects_concurrent_writer(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    add(first_writer, TOTALS_TABLE, ("a", 1))
    with pytest.raises(RuntimeError, match="another writer"):
        add(second_writer, TOTALS_TABLE, ("a", 2))
    with pytest.raises(FileExistsError), first_writer.commit(COMMIT_METADATA):
        add(Store(spark, output), TOTALS_TABLE, ("a", 3))
    assert collect_rows(Store(spark, output).read(TOTALS_TABLE)) == [("a", 3)]


def test_rejects_commit_from_different_job(spark, output):
    store = Store(spark, output)
    add(store, TOTALS_TABLE, ("a", 1))
    with pytest.raises(ValueError, match="another job"), store.commit({"job": "other"}):
        pass


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(shared_folder in uri for uri in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
