"""Tests for warehouse transactions, scratch tables and the audit log."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from fxledger.concurrency import run_concurrently
from fxledger.plans.workspace import compact_tables, open_working_copy
from fxledger.sources.tables import read_table
from fxledger.storage import warehouse as storage
from fxledger.storage.audit import RunLog, read_last_run
from fxledger.storage.scratch import materialize, scratch_scope, get_shared_folder
from fxledger.storage.warehouse import Destination, Warehouse
from tests.support.rows import to_sorted_tuples

SCHEMA = "id BIGINT, name STRING"


def test_failed_transaction_commits_nothing(spark, frame, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("a", frame(SCHEMA, [(1, "old")]))
    failing_df = frame(SCHEMA, [(1, "x")]).selectExpr(
        "id", "string(raise_error('disk full')) AS name"
    )
    with pytest.raises(
        Exception, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.replace("a", frame(SCHEMA, [(1, "new")]))
        assert to_sorted_tuples(transaction.read("a")) == [(1, "new")]
        assert to_sorted_tuples(warehouse.read("a")) == [(1, "old")]
        transaction.replace_all({"b": frame(SCHEMA, [(2, "new")]), "c": failing_df})
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert list(snapshot.tables) == ["a"]
    assert to_sorted_tuples(snapshot.read("a")) == [(1, "old")]


def test_readers_see_latest_commit(spark, warehouse):
    for commit_no in range(1, 14):
        with warehouse.transaction() as transaction:
            transaction.marks["number"] = commit_no
        assert Warehouse(spark, warehouse.root).snapshot().marks == {
            "number": commit_no
        }


def test_stale_writer_fails_after_concurrent_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_transaction:
        slow_transaction.marks["writer"] = "slow"
        with Warehouse(spark, warehouse.root).transaction() as fast_transaction:
            fast_transaction.marks["writer"] = "fast"
    assert warehouse.snapshot().marks == {"writer": "fast"}


def test_append_keeps_existing_rows_and_upsert_replaces_them(frame, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append_missing("a", frame(SCHEMA, [(1, "first")]), ["id"])
        assert transaction.append_missing(
            "a", frame(SCHEMA, [(1, "second"), (2, "second")]), ["id"]
        ) == {"rows": 1}
        transaction.upsert("a", frame(SCHEMA, [(2, "third"), (3, "third")]), ["id"])
        with pytest.raises(ValueError, match="cannot append"):
            transaction.append("a", frame("id STRING, name STRING", [("4", "x")]))
    assert to_sorted_tuples(warehouse.read("a")) == [
        (1, "first"),
        (2, "third"),
        (3, "third"),
    ]


def test_split_routes_each_row_to_exactly_one_table(frame, warehouse):
    with warehouse.transaction() as transaction:
        df = frame(SCHEMA, [(1, "good"), (2, "bad"), (3, None)])
        accepted_dest = Destination("kept", ["id"])
        rejected_dest = Destination("aside", df.columns)
        counts = transaction.split(df, "name = 'bad'", accepted_dest, rejected_dest)
    assert counts == {"accepted": 2, "rejected": 1}
    assert (
        to_sorted_tuples(warehouse.read("kept")),
        to_sorted_tuples(warehouse.read("aside")),
    ) == ([(1,), (3,)], [(2, "bad")])


def test_writing_to_copy_does_not_modify_source(spark, frame, warehouse, tmp_path):
    source_path = str(tmp_path / "source")
    frame(SCHEMA, [(1, "source")]).write.parquet(source_path)
    with warehouse.transaction() as transaction:
        transaction.create("a", SCHEMA, source_path)
        transaction.append("a", frame(SCHEMA, [(2, "copy")]))
        transaction.create("a", SCHEMA)
    assert to_sorted_tuples(warehouse.read("a")) == [(1, "source"), (2, "copy")]
    assert to_sorted_tuples(spark.read.parquet(source_path)) == [(1, "source")]


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_local_mode_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[4]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=context
    )
    monkeypatch.setenv("FXLEDGER_SCRATCH_DIR", "/chosen")
    assert get_shared_folder(session) == "/chosen"
    monkeypatch.delenv("FXLEDGER_SCRATCH_DIR")
    assert get_shared_folder(session) == "file:/tables"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_errors_are_logged_on_failed_step_and_parent_steps(warehouse):
    with RunLog(warehouse).step("earlier run"):
        pass
    log = RunLog(warehouse)
    with pytest.raises(KeyError), log.step("outer", day=1):
        with log.step("fine") as step:
            step.row_count = 3
        with log.step("broken", file="a", sheet="b"):
            raise KeyError(7)
    assert to_sorted_tuples(
        read_last_run(warehouse),
        "step",
        "parent_step",
        "row_count",
        "params",
        "error_text",
    ) == [
        ("broken", "outer", None, "@file=a; @sheet=b", "KeyError: 7"),
        ("fine", "outer", 3, "", None),
        ("outer", None, None, "@day=1", "KeyError: 7"),
    ]


def test_run_log_appends_to_legacy_log_table(frame, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "run_log", frame("run_log", [{"log_id": 1, "step": "earlier"}])
        )
    with RunLog(warehouse).step("later") as step:
        step.dropped_count = 2
    assert to_sorted_tuples(warehouse.read("run_log"), "step", "dropped_count") == [
        ("earlier", None),
        ("later", 2),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = [Path(urlsplit(file).path) for file in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_replaced_folders_are_listed_as_unused_but_not_deleted(frame, warehouse):
    df = frame(SCHEMA, [(1, "one")])
    with warehouse.transaction() as first_transaction:
        first_transaction.replace("names", df)
    with warehouse.transaction() as second_transaction:
        second_transaction.split(
            df,
            "false",
            Destination("names", ["name"], append=False),
            Destination("aside", ["id"]),
        )
    assert warehouse.unused_folders() == first_transaction.tables["names"].folders
    assert to_sorted_tuples(first_transaction.read("names")) == [(1, "one")]


def test_missing_data_folder_registers_no_table(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_working_copy(spark, str(tmp_path / "nowhere"), warehouse.root, "ledgers")
    assert not warehouse.snapshot().has("ledgers")


def test_retried_task_output_is_written_and_counted_once(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    with warehouse.transaction() as transaction:
        counts = transaction.replace(
            "numbers", spark.range(0, 50_000, 1, 2).mapInArrow(fail_once, "id BIGINT")
        )
    assert counts["rows"] == warehouse.read("numbers").count() == 50_000


def test_latest_upsert_replaces_all_rows_with_matching_key(spark, frame, warehouse):
    batches = [
        [(1, "a"), (1, "b"), (2, "a"), (3, "a")],
        [(1, "c"), (2, "c")],
        [],
        [(2, "d"), (2, "e")],
    ]
    for rows in batches:
        with warehouse.transaction() as transaction:
            assert transaction.upsert("names", frame(SCHEMA, rows), ["id"]) == {
                "rows": len(rows)
            }
    assert to_sorted_tuples(Warehouse(spark, warehouse.root).read("names")) == [
        (1, "c"),
        (2, "d"),
        (2, "e"),
        (3, "a"),
    ]

    with warehouse.transaction() as transaction:
        transaction.upsert("names", frame(SCHEMA, [(4, "d")]), ["name"])
        transaction.append("names", frame(SCHEMA, [(5, "d")]))
    assert to_sorted_tuples(warehouse.read("names")) == [
        (1, "c"),
        (2, "e"),
        (3, "a"),
        (4, "d"),
        (5, "d"),
    ]


def test_upsert_rewrites_only_affected_buckets(spark, frame, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "BUCKET_BYTES", 1)
    monkeypatch.setattr(storage, "MAX_BUCKETS", 4)
    with warehouse.transaction() as first_transaction:
        first_transaction.replace(
            "names", frame(SCHEMA, [(key, "old") for key in range(50)])
        )
        first_transaction.upsert("names", frame(SCHEMA, [(1, "first")]), ["id"])
        first_transaction.append("names", frame(SCHEMA, [(50, "old")]))
    with Warehouse(spark, warehouse.root).transaction() as second_transaction:
        second_transaction.upsert("names", frame(SCHEMA, [(50, "second")]), ["id"])
    folders_before, folders_after = (
        set(transaction.tables["names"].folders)
        for transaction in (first_transaction, second_transaction)
    )
    assert (len(folders_before & folders_after), len(folders_after)) == (3, 4)
    assert dict(to_sorted_tuples(warehouse.read("names"))) == dict.fromkeys(
        range(50), "old"
    ) | {1: "first", 50: "second"}


def test_partition_overwrite_preserves_other_partitions(frame, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "names", frame(SCHEMA, [(1, "old"), (2, "old"), (3, "old")])
        )
        transaction.replace_partitions(
            "names", frame(SCHEMA, [(2, "new")]), "id", [2, 3]
        )
    assert to_sorted_tuples(warehouse.read("names")) == [(1, "old"), (2, "new")]
    assert to_sorted_tuples(transaction.read("names", [2])) == [(2, "new")]


def test_compaction_preserves_all_rows(frame, warehouse):
    with warehouse.transaction() as transaction:
        for row_id in range(3):
            transaction.append("names", frame(SCHEMA, [(row_id, "appended")]))
    assert warehouse.unused_folders() == []
    compact_tables(warehouse)
    assert len(warehouse.unused_folders()) == 3
    assert to_sorted_tuples(warehouse.read("names")) == [
        (row_id, "appended") for row_id in range(3)
    ]


def test_warehouse_can_be_used_as_input_and_working_copy_source(
    spark, frame, warehouse
):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "ledgers", frame("ledgers", [(1, None, "old"), (2, None, "old")])
        )
        transaction.upsert("ledgers", frame("ledgers", [(2, 1, "new")]), ["ledger_id"])
    working_copy = open_working_copy(spark, warehouse.root, None, "ledgers")
    for ledgers_df in (
        read_table(spark, warehouse.root, "ledgers"),
        working_copy.read("ledgers"),
    ):
        assert to_sorted_tuples(ledgers_df) == [(1, None, "old"), (2, 1, "new")]
