"""Test table and folder storage under replays, crashes and long-running workloads."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logtally.folders import Folder, materialize, create_scratch_folder, scratch_scope
from logtally.jobs.upkeep import reclaimable
from logtally.sources import tables
from logtally.sources.tables import (
    AppendTable,
    DailyTable,
    HistoryTable,
    SnapshotTable,
    UpsertTable,
)
from tests.comparing import sort_rows, rows, utc

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
DAILY_TABLE_SCHEMA = "dated date, n int"


def numbers(spark, *values):
    return spark.range(1).select(F.explode(F.lit(list(values))).alias("n"))


def make_daily_table(spark, folder):
    return DailyTable(spark, str(folder), DAILY_TABLE_SCHEMA, F.col("dated"))


def test_unwritten_table_reads_as_empty_with_schema(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "absent"), "n int")
    assert table.read().dtypes == [("n", "int")] and table.read().isEmpty()


def test_snapshot_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "odd [name] *"), "n int")
    table.replace(numbers(spark, 1, 2))
    table.replace(table.read().select((F.col("n") * 10).alias("n")))
    assert rows(table.read()) == [(10,), (20,)]
    assert rows(table.read(before=1)) == [(1,), (2,)]


def test_replayed_write_is_skipped_after_restart(spark, tmp_path):
    AppendTable(spark, str(tmp_path), "n int").append(numbers(spark, 1), 7)
    reopened_table = AppendTable(spark, str(tmp_path), "n int")
    reopened_table.append(numbers(spark, 1), 7)
    reopened_table.append(numbers(spark, 2), 8)
    assert rows(reopened_table.read()) == [(1,), (2,)]
    with pytest.raises(ValueError, match="another history"):
        reopened_table.append(numbers(spark, 3), 0)


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "n int")
    table.replace(numbers(spark, 1), 0)
    failing_df = spark.range(4).select(
        F.when(F.col("id") < 3, 5).otherwise(F.raise_error("lost")).alias("n")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df, 1)
    assert rows(table.read()) == [(1,)]
    table.replace(numbers(spark, 2), 1)
    assert rows(table.read()) == [(2,)]


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    table = make_daily_table(spark, tmp_path)
    table.replace_days(
        spark.createDataFrame(
            [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)], DAILY_TABLE_SCHEMA
        )
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace_days(
        spark.createDataFrame([(TUESDAY, 20)], DAILY_TABLE_SCHEMA), [TUESDAY, WEDNESDAY]
    )

    reopened_table = make_daily_table(spark, tmp_path)
    assert rows(reopened_table.read()) == [(None, 4), (MONDAY, 1), (TUESDAY, 20)]
    assert (
        reopened_table.read([MONDAY]).inputFiles() == monday_files
        and len(monday_files) == 1
    )
    replaced_partitions = [
        Path(folder).name for folder in reopened_table.replaced_folders()
    ]
    assert replaced_partitions == [f"day={TUESDAY}", f"day={WEDNESDAY}"]


@pytest.mark.parametrize("version", ["batch_id", "n"])
def test_upserts_match_reference_dict_across_compactions_replays_and_restarts(
    spark, tmp_path, version
):
    rng, expected = random.Random(3), {}
    schema = "at timestamp, name string, n int"
    keys = [
        (utc(f"2024-03-0{day}T23:00"), name)
        for day in (4, 5, 6)
        for name in ("a", None)
    ]
    for batch_id in range(7):
        table = UpsertTable(
            spark, str(tmp_path), schema, ["at", "name"], "at", version, fold_every=3
        )
        batch = [(*key, rng.randrange(1000)) for key in rng.sample(keys, 2)]
        for _ in range(2):
            table.upsert(spark.createDataFrame(batch, schema), batch_id)
        for timestamp, name, n in batch:
            key = (timestamp.replace(tzinfo=None), name)
            expected[key] = n if version == "batch_id" else max(n, expected.get(key, 0))
        expected_rows = sort_rows((*key, n) for key, n in expected.items())
        assert rows(table.read()) == expected_rows
        assert rows(table.read([TUESDAY])) == [
            row for row in expected_rows if row[0].date() == TUESDAY
        ]


def test_compaction_skips_unchanged_hourly_partitions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "at timestamp, n int", ["at"], "at", fold_every=1
    )
    for n, time in enumerate(["08:59", "09:00", "09:01"]):
        table.upsert(
            numbers(spark, n).withColumn("at", F.lit(utc(f"2024-03-04T{time}"))), n
        )
    assert [n for _, n in rows(table.read())] == [0, 1, 2]
    assert [
        len(list(tmp_path.glob(f"folded/*/*T{hour}"))) for hour in ("08", "09")
    ] == [1, 2]


def test_history_is_compacted_across_replays_and_restarts(spark, tmp_path):
    for n in range(7):
        for _ in range(2):
            history = HistoryTable(spark, str(tmp_path), "n int", fold_every=3)
            history.append(numbers(spark, n).coalesce(1), n)
        assert rows(history.read()) == [(value,) for value in range(n + 1)]
    assert len(history.read().inputFiles()) == 3


def test_opening_long_history_avoids_per_batch_py4j_calls(spark, tmp_path):
    # Simulate already compacted batches with committed folders that contain no data.
    for batch_id in range(10_000):
        (folder := tmp_path / "changes" / f"{batch_id:010d}-append-0").mkdir(
            parents=True
        )
        (folder / "_COMMITTED").touch()
    AppendTable(spark, str(tmp_path / "folded"), "n int").append(
        numbers(spark, 1), 9999
    )
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        history_df = HistoryTable(spark, str(tmp_path), "n int").read()
    assert send_command_spy.call_count < 1000 and rows(history_df) == [(1,)]


def test_reclaimable_lists_exactly_the_unreferenced_folders(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path / "counts/run-000002"),
        "at timestamp, n int",
        ["at"],
        "at",
        fold_every=2,
    )
    for n in range(5):
        table.upsert(numbers(spark, n).withColumn("at", F.lit(utc("2024-03-04"))), n)
    crashed_path, in_progress_path = (
        f"counts/run-000002/changes/000000000{n}-append-0" for n in (4, 5)
    )
    for relative_path in (
        "counts/run-000001",
        "counts/notes",
        crashed_path,
        in_progress_path,
    ):
        (tmp_path / relative_path).mkdir()

    reclaimable_paths = [
        Path(folder.path) for folder in reclaimable(Folder(spark, str(tmp_path)))
    ]
    assert {tmp_path / "counts/run-000001", tmp_path / crashed_path} < set(
        reclaimable_paths
    )
    assert (
        set(reclaimable_paths[1:]) == set(map(Path, table.replaced_folders()))
        and len(reclaimable_paths) == 6
    )
    assert not any(
        str(folder) in file
        for folder in reclaimable_paths
        for file in table.read().inputFiles()
    )


def test_create_rejects_schema_mismatch(spark, tmp_path):
    UpsertTable(
        spark, str(tmp_path), "at timestamp, n int", ["at"], "at"
    ).create().create()
    with pytest.raises(ValueError, match="holds"):
        UpsertTable(
            spark, str(tmp_path), "at timestamp, n string", ["at"], "at"
        ).create()


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "GRACE_WRITES", 1)
    (tmp_path / "notes.txt").write_text("somebody else's")
    SnapshotTable(spark, str(tmp_path), "n int").replace(numbers(spark, 0))
    table = SnapshotTable(spark, str(tmp_path), "n int")
    for n in range(1, 6):
        table.replace(numbers(spark, n))
    assert table.numbers() == [0, 4, 5]
    assert table.replaced_folders() == [table.folders()[0].path]
    assert (tmp_path / "notes.txt").exists() and rows(table.read()) == [(5,)]


def test_repeated_upserts_keep_folder_count_bounded_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "GRACE_WRITES", 1)
    table = UpsertTable(
        spark, str(tmp_path), "at timestamp, n int", ["at"], "at", fold_every=2
    )
    for n in range(10):
        timestamp_col = F.lit(utc("2024-03-04" if n else "2024-03-01")).alias("at")
        table.upsert(numbers(spark, n).select(timestamp_col, "n"), n)
    assert [n for _, n in rows(table.read())] == [0, 9]
    assert len(list(tmp_path.glob("*/*"))) <= 4


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(numbers(spark, 1), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Folder(spark, f).uri().startswith(Folder(spark, checkpoint_dir).uri())
        for f in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [(1,)]


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    def create_marked_folder() -> Folder:
        folder = Folder(spark, create_scratch_folder(spark, "test"))
        folder.mark("here")
        return folder

    existing_folder = create_marked_folder()
    with scratch_scope():
        scoped_folder = create_marked_folder()
    assert [
        folder.has("here")
        for folder in (existing_folder, scoped_folder, create_marked_folder())
    ] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
