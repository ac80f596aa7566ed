"""Test that table writes are atomic and idempotent, and cleanup is limited to the current run."""

from __future__ import annotations

import subprocess
import sys
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.files import OwnedDirectory, exists
from footfall.sinks.folders import AppendTable, SnapshotTable
from footfall.sinks.keyed import KeyedTable
from footfall.workspace import ScratchSpace, shared_folder
from tests.comparing import assert_rows
from tests.rows import make_df

MONDAY = date(2018, 12, 24)
TUESDAY = date(2018, 12, 25)
KEYED_SCHEMA = "day date, key string, label string, total long"
REPORT_SCHEMA = "task_id string, cid string"


def make_keyed_table(spark, folder) -> KeyedTable:
    keys = ["day", "key"]
    merge_funcs = {"total": F.sum}
    return KeyedTable(spark, str(folder), KEYED_SCHEMA, keys, col("day"), merge_funcs)


def list_batch_ids(folder) -> list[int]:
    return sorted(int(path.name.removeprefix("batch=")) for path in folder.iterdir())


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert_rows(table.read(), [])
    for batch_id in (0, 1, 1, 0):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows(table.read(), [(0,), (1,)])


def test_upsert_updates_inserts_and_ignores_replayed_batches(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    first_batch = [
        (MONDAY, "a", "old", 1),
        (MONDAY, None, "old", 1),
        (TUESDAY, "a", "kept", 1),
    ]
    second_batch = [
        (MONDAY, "a", "new", 2),
        (MONDAY, None, None, 2),
        (MONDAY, "b", "new", 2),
    ]
    for batch_id, rows in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (0, first_batch),
    ]:
        table.upsert(batch_id, make_df(spark, KEYED_SCHEMA, rows))
    merged = [(MONDAY, "a", "new", 3), (MONDAY, None, None, 3)]
    assert_rows(table.read(), [*merged, second_batch[2], first_batch[2]])
    assert_rows(table.read(before=1), first_batch)


def test_compaction_preserves_all_rows_and_files_from_earlier_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SETTLE_AFTER", 2)
    earlier_run = make_keyed_table(spark, tmp_path)
    table = make_keyed_table(spark, tmp_path)
    earlier_run.upsert(0, make_df(spark, KEYED_SCHEMA, [(MONDAY, "a", "0", 1)]))
    for batch_id in range(1, 9):
        table.upsert(
            batch_id, make_df(spark, KEYED_SCHEMA, [(TUESDAY, "a", str(batch_id), 1)])
        )

    reader = make_keyed_table(spark, tmp_path)
    assert_rows(reader.read(), [(MONDAY, "a", "0", 1), (TUESDAY, "a", "8", 8)])
    assert list_batch_ids(tmp_path / "changes") == [0, 6, 7, 8]
    assert 3 not in list_batch_ids(tmp_path / "runs")
    tuesday_rows = table.matching(make_df(spark, "day date", [(TUESDAY,)]), before=8)
    assert_rows(tuesday_rows, [(TUESDAY, "a", "7", 7)])
    assert all("epoch_day=17890" in file for file in tuesday_rows.inputFiles())


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "SETTLE_AFTER", 2)
    monkeypatch.setattr(KeyedTable, "BUCKET_BYTES", 50_000)
    table = KeyedTable(
        spark, str(tmp_path), "id long, n long", ["id"], None, {"n": F.sum}, "id"
    )
    for batch_id, num_rows in enumerate([200_000, *[1] * 7]):
        table.upsert(batch_id, spark.range(num_rows).selectExpr("id", "1L AS n"))
    assert spark.read.parquet(f"{tmp_path}/runs").count() < 200_010
    result = table.matching(spark.range(1))
    assert_rows(result, [(0, 8)])
    assert spark.read.parquet(*result.inputFiles()).count() < 15_000


def test_reader_sees_complete_batches_during_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "SETTLE_AFTER", 2)
    writer = make_keyed_table(spark, tmp_path)
    reader = make_keyed_table(spark, tmp_path)
    increment = make_df(spark, KEYED_SCHEMA, [(MONDAY, "a", "same", 1)])
    writer.upsert(0, increment)
    writer.upsert(1, increment)
    list_compacted_versions = reader._settled.batch_ids

    def list_versions_then_upsert():
        versions = list_compacted_versions()
        writer.upsert(2, increment)
        return versions

    monkeypatch.setattr(reader._settled, "batch_ids", list_versions_then_upsert)
    assert_rows(reader.read(), [(MONDAY, "a", "same", 3)])


def test_snapshot_reads_latest_version_and_expires_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SnapshotTable, "KEPT_VERSIONS", 2)
    table = SnapshotTable(spark, str(tmp_path), "id long")
    for batch_id, size in enumerate([3, 2, 1, 0]):
        table.replace(batch_id, spark.range(size))
    assert_rows(table.read(), [])
    assert_rows(table.read(before=3), [(0,)])
    assert list_batch_ids(tmp_path) == [2, 3]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    with ScratchSpace() as scratch:
        (file,) = scratch.table(spark.range(1, numPartitions=1)).inputFiles()
        assert shared_folder(spark).removeprefix("file:") in file
        assert exists(spark, file)
    assert not exists(spark, file)


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, str(tmp_path))


def test_fallback_shared_folder_is_deleted_on_application_exit(tmp_path, monkeypatch):
    # Ignore the installation's Spark defaults, which may configure a shared folder.
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path))
    script = """
from footfall.session import build_session
from footfall.workspace import new_folder
spark = build_session("local[1]")
spark.range(3).write.parquet(folder := new_folder(spark, "rows"))
print(folder)
"""
    root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, text=True
    )
    folder = Path(stdout.splitlines()[-1].removeprefix("file:")).parent
    assert folder.parent.exists() and not folder.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
