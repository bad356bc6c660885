"""Tests for tables, archives, logs and folders."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_row_multiset
from tests.settings import settings
from varve import ChecksFailed, LoadContext, Severity, Status
from varve.operators.checks import HISTORY_CHECKS
from varve.plans.quality import run_history_checks
from varve.sources.archive import DatedArchive
from varve.sources.clustered import write_ordered
from varve.sources.folders import Folder, create_work_folder
from varve.sources.query import evaluate_query
from varve.sources.table import CURRENT, RETENTION_SETTING


def test_draft_is_visible_only_after_publish(warehouse, frame):
    table = warehouse.save("numbers", frame("n int", (1,)))
    snapshot_df = table.read()
    draft = table.write(frame("n int", (2,)), table.latest())
    assert to_row_multiset(table.read()) == {(1,): 1}
    table.publish(draft)
    assert to_row_multiset(table.read()) == {(2,): 1} and to_row_multiset(
        snapshot_df
    ) == {(1,): 1}


def test_second_concurrent_writer_fails_to_publish(warehouse, frame):
    table = warehouse.save("numbers", frame("n int", (1,)))
    first, second = (table.write(frame("n int", (n,)), table.latest()) for n in (2, 3))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert to_row_multiset(table.read()) == {(2,): 1}


def test_compaction_merges_folders_and_preserves_rows(warehouse, frame):
    table = warehouse.table("numbers", frame("n int").schema)
    for number in range(5):
        table.append(frame("n int", (number,), (number,)))
    table.compact(CURRENT)
    reopened = warehouse.table("numbers", table.schema)
    assert (reopened.latest().number, len(reopened.latest().paths())) == (6, 1)
    assert to_row_multiset(reopened.read()) == {(number,): 2 for number in range(5)}


def test_unused_folders_are_listed_but_not_deleted(warehouse, frame, spark):
    for number in range(3):
        table = warehouse.save("numbers", frame("n int", (number,)))
    assert not table.unused_folders()
    with settings(spark, {RETENTION_SETTING: "0"}):
        [unused_path] = table.unused_folders()
    assert Path(unused_path).is_dir()
    assert not hasattr(Folder(warehouse.spark, unused_path), "remove")


@pytest.mark.parametrize("name", ["../outside", "a/b", "_hidden", ""])
def test_rejects_invalid_table_names(warehouse, frame, name):
    with pytest.raises(ValueError):
        warehouse.save(name, frame("n int"))


def test_cluster_work_folder_requires_and_uses_checkpoint_dir():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert create_work_folder(session, "test").path.startswith(
        "hdfs:///shared/varve-test-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_work_folder(mock_cluster_session({}), "test")


def test_archive_reads_by_date_and_rejects_overwrite(spark, frame, tmp_path):
    schema = "at timestamp_ntz, note string"
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    next_day = datetime(2024, 3, 11)
    df = frame(schema, (dst_gap_time, ""), (dst_gap_time, None), (next_day, "😀 "))
    archive = DatedArchive(spark, str(tmp_path), "notes", schema)
    archive.write(df, F.col("at"))

    assert (tmp_path / "2024/03/10/notes.orc").is_dir()
    assert set(to_row_multiset(archive.read(date(2024, 3, 10)))) == {
        (dst_gap_time, ""),
        (dst_gap_time, None),
    }
    assert to_row_multiset(
        archive.restore(archive.days(), "day").drop("day")
    ) == to_row_multiset(df)
    with pytest.raises(FileNotFoundError, match="2024-03-12"):
        archive.read(date(2024, 3, 12))
    with pytest.raises(FileExistsError):
        archive.write(df, F.col("at"))


def test_write_ordered_sorts_within_and_across_files(spark, tmp_path):
    path = str(tmp_path / "ordered")
    write_ordered(
        spark.range(2_000).select(F.hash("id").alias("key")), path, ["key"], files=4
    )
    files = sorted(spark.read.parquet(path).inputFiles())
    keys = [row.key for file in files for row in spark.read.parquet(file).collect()]
    assert len(files) == 4 and keys == sorted(keys)


def test_query_is_evaluated_once_and_leaves_no_temp_view(spark, frame):
    query = "WITH t AS (SELECT n, uuid() AS drawn, '{x}' AS text FROM numbers) SELECT * FROM t;"
    with evaluate_query(spark, query, {"numbers": frame("n int", (1,), (2,))}) as df:
        assert to_row_multiset(df, "drawn") == to_row_multiset(
            df.repartition(2), "drawn"
        )
        assert set(to_row_multiset(df, "n", "text")) == {(1, "{x}"), (2, "{x}")}
    assert not spark.catalog.tableExists("numbers")


def test_load_status_is_scoped_to_table_session_and_package(warehouse):
    log = warehouse.log
    context = LoadContext("S1", "nightly")
    for status in (Status.RUNNING, Status.FAILED, Status.SKIPPED):
        log.append("a", context, status)
    assert log.status("a", context) is Status.FAILED
    assert (
        log.status("b", context)
        is log.status("a", LoadContext("S1", "other"))
        is Status.READY
    )
    assert log.entries().count() == 3 and log.entries("b").isEmpty()


def test_strict_history_checks_raise_unless_downgraded_to_warnings(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with pytest.raises(ChecksFailed, match="overlap"):
        run_history_checks(spark, data_dir, strict=True)
    severity_overrides = dict.fromkeys(HISTORY_CHECKS, Severity.WARNING)
    results_df = run_history_checks(spark, data_dir, severity_overrides, strict=True)
    assert to_row_multiset(results_df, "severity") == {("warning",): 5}
