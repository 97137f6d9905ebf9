"""Tests for batch job outputs and idempotency."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtally import folders
from logtally.functions.utc import DAY, HOUR
from logtally.jobs import ingest, upkeep
from logtally.jobs.emit import EventEmitter, publish_stream
from logtally.operators import synthesis
from logtally.operators.catalog import build_demo_catalog
from logtally.operators.documents import HISTORY_SCHEMA, to_history, downsample
from logtally.operators.events import decode
from logtally.plans.lake.queries import lake_table_sql
from logtally.schema import LOG_FIELDS, MESSAGE_ID, MESSAGE_SCHEMA
from logtally.sources.datasets import read_table
from logtally.sources.lake import Archive, Lake
from logtally.sources.tables import SnapshotTable
from logtally.sources.topics import FolderTopic
from tests import made_up
from tests.comparing import records, rows, utc
from tests.made_up import make_event, timestamp_at
from tests.test_events import INVALID_PAYLOADS, VALID_PAYLOADS


@pytest.fixture
def lake(spark, rough_dir, tmp_path):
    populated_lake = Lake(spark, str(tmp_path / "it's a lake"))
    populated_lake.append(read_table(spark, rough_dir, "lake_lines"))
    return populated_lake


@pytest.fixture
def database(spark):
    yield "test_logs"
    spark.sql("DROP DATABASE IF EXISTS test_logs CASCADE")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test with and without broadcast joins."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def scratch_rows(monkeypatch, tmp_path):
    """Return a function that counts the rows the test has written to the scratch directory."""
    scratch_dir = tmp_path / "scratch [1]"
    monkeypatch.setattr(folders, "_shared_root", lambda _: str(scratch_dir))
    return lambda: sum(
        pq.read_metadata(file).num_rows for file in scratch_dir.rglob("*.parquet")
    )


def make_topic_df(spark, *messages: tuple):
    """Build a topic DataFrame from (partition, offset, arrival second, payload) tuples. Any field may be None."""
    times = (
        None if second is None else made_up.START_TIME + timedelta(seconds=second)
        for _, _, second, _ in messages
    )
    return spark.createDataFrame(
        [(*row[:2], time, row[3]) for row, time in zip(messages, times)], MESSAGE_SCHEMA
    )


def read_part_files(directory: str) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(directory).glob("part-*")}


def test_declare_table_idempotently_creates_external_table_with_comments(
    spark, lake, database, tmp_path
):
    files = read_part_files(lake.path)
    view_name = lake.declare_table(database)
    assert lake.declare_table(database) == view_name
    assert (
        spark.catalog.getTable(f"{database}.service_logs_lines").tableType == "EXTERNAL"
    )
    assert (
        tuple(c.name for c in spark.catalog.listColumns(view_name) if c.description)
        == LOG_FIELDS
    )
    assert not spark.table(view_name).isEmpty()
    with pytest.raises(ValueError, match="already declared"):
        Lake(spark, str(tmp_path / "elsewhere")).declare_table(database)
    spark.sql(f"DROP VIEW {view_name}")
    spark.sql(f"DROP TABLE {database}.service_logs_lines")
    assert read_part_files(lake.path) == files


def test_sql_view_matches_lake_logs(spark, lake, database):
    samples = [
        (text or b"").decode(errors="replace").strip("\n")
        for text in (*VALID_PAYLOADS, *INVALID_PAYLOADS, b"\t")
    ]
    lake.append(
        spark.createDataFrame([(text,) for text in samples], "line_text string")
    )
    assert rows(spark.table(lake.declare_table(database))) == rows(lake.logs())


def test_lake_query_leaves_catalog_unchanged(spark, lake, rough_dir):
    expected = rows(lake_table_sql(spark, rough_dir))
    assert not spark.catalog.databaseExists("logs_db")
    try:
        existing_view = lake.declare_table()
        assert rows(lake_table_sql(spark, rough_dir)) == expected
        assert spark.table(existing_view).count() == sum(row[3] for row in expected)
    finally:
        spark.sql("DROP DATABASE logs_db CASCADE")


def test_load_idempotently_splits_messages_into_clean_and_quarantine(
    spark, rough_dir, tmp_path
):
    messages_df = read_table(spark, rough_dir, "topic_messages")
    for _ in range(2):
        tables = ingest.ValidatedMessages(spark, str(tmp_path))
        tables.load(messages_df)
    clean_df = tables.clean()
    quarantine_df = tables.quarantine()
    loaded_ids_df = clean_df.select(*MESSAGE_ID).union(
        quarantine_df.select(*MESSAGE_ID)
    )
    assert rows(loaded_ids_df) == rows(messages_df.select(*MESSAGE_ID))
    assert (
        clean_df.dropna(subset=[c for c in clean_df.columns if c != "message"]).count()
        == clean_df.count()
        > 0
    )
    assert set(rows(quarantine_df.select(messages_df.columns))) <= set(
        rows(messages_df)
    )


def test_compaction_writes_one_file_per_date_and_quarantines_invalid_lines(
    spark, lake, tmp_path
):
    table = ingest.CompactedLake(spark, str(tmp_path / "compacted"))
    for _ in range(2):
        table.load(lake)
    lines_df = lake.decoded_lines()
    assert rows(table.events().select(*LOG_FIELDS)) == rows(
        lines_df.filter("is_object").select(*LOG_FIELDS)
    )
    assert rows(table.set_aside()) == rows(
        lines_df.filter("NOT is_object").select("line_text")
    )
    files = rows(table.events().select("event_date", F.input_file_name()).distinct())
    assert len(files) == len(dict(files))


def test_repair_is_append_only_and_idempotent(spark, rough_dir, lake):
    messages_df = read_table(spark, rough_dir, "topic_messages")
    files_before = read_part_files(lake.path)
    count_before = lake.lines().count()
    missing_count = ingest.repair(lake, messages_df).count()
    files_after = read_part_files(lake.path)
    assert (
        files_before.items() < files_after.items()
        and lake.lines().count() == count_before + missing_count
    )
    assert ingest.repair(lake, messages_df).isEmpty()
    assert read_part_files(lake.path) == files_after


def test_repair_materializes_unique_messages_once(spark, lake, scratch_rows):
    messages_df = made_up.messages(
        spark, *(make_event(second) for second in range(200))
    )
    assert ingest.repair(lake, messages_df).count() == scratch_rows() == 200


def test_repair_materializes_duplicate_payload_counts_once(
    spark, lake, either_size, scratch_rows
):
    payloads = [make_event(second) for second in range(100)]
    missing_count = ingest.repair(
        lake, made_up.messages(spark, *payloads, *payloads)
    ).count()
    assert missing_count == 2 * len(payloads)
    # Each message is materialized twice: as a candidate and in the result.
    assert scratch_rows() <= len(payloads) + 2 * missing_count


def test_repair_by_content_handles_nulls_and_duplicates(spark, either_size, tmp_path):
    # All payloads are synthetic, including the malformed ones.
    lake = Lake(spark, str(tmp_path))
    lines = ['{"kept":1}', '{"kept":1}', '{"partly":1}', "", None]
    lake.append(spark.createDataFrame([(line,) for line in lines], "line_text string"))
    topic_df = make_topic_df(
        spark,
        *[(0, 1, 9, b'{"redelivered":1}')] * 2,
        (None, 2, None, b'{"bare":1}'),
        (0, 3, 0, b'{"kept":1}'),
        *[
            (0, 4, 3, b'{"partly":1}'),
            (1, 5, 1, b'{"partly":1}'),
            (1, 6, 2, b'{"partly":1}'),
        ]
        * 2,
        *[(0, 8, 1, b'{"resent":1}'), (1, 7, 2, b'{"resent":1}')],
        *[
            (2, 1, 1, b'{"same id":1}'),
            (2, 1, 2, b'{"same id":1}'),
            (2, 1, 3, b'{"same id":2}'),
        ],
        *[
            (3, None, 1, b'{"no offset":1}'),
            (3, None, 1, b'{"no offset":2}'),
            (3, 1, 2, b'{"no offset":2}'),
        ],
        *[
            (4, n, 0, payload)
            for n, payload in enumerate([None, b"", b"[]", b"{\n}", b'{"a":"\xff"}'])
        ],
    )
    assert rows(ingest.repair(lake, topic_df)) == [
        (None, 2, None, 1, 0, '{"bare":1}'),
        (0, 1, timestamp_at(9), 1, 0, '{"redelivered":1}'),
        (0, 4, timestamp_at(3), 3, 1, '{"partly":1}'),
        (0, 8, timestamp_at(1), 2, 0, '{"resent":1}'),
        (1, 6, timestamp_at(2), 3, 1, '{"partly":1}'),
        (1, 7, timestamp_at(2), 2, 0, '{"resent":1}'),
        (2, 1, timestamp_at(1), 2, 0, '{"same id":1}'),
        (2, 1, timestamp_at(2), 2, 0, '{"same id":1}'),
        (2, 1, timestamp_at(3), 1, 0, '{"same id":2}'),
    ]
    assert lake.lines().count() == len(lines) + 9
    assert (
        ingest.repair(lake, topic_df).isEmpty()
        and ingest.repair(lake, make_topic_df(spark)).isEmpty()
    )


def test_find_unarchived_messages_stores_offset_ranges_and_pushes_down_time_filter(
    spark, tmp_path, scratch_rows, capsys
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.deliver(make_topic_df(spark, *((0, n, n, b"{}") for n in range(1000))))
    archive = Archive(spark, str(tmp_path / "archive")).create()
    in_outage = F.col("msg_offset").between(200, 599)
    archive.add_repaired(topic.read(spark).filter(~in_outage))
    missing_df = ingest.find_unarchived_messages(topic.read(spark), archive)
    assert rows(missing_df) == rows(topic.read(spark).filter(in_outage))
    assert scratch_rows() < 10
    missing_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(broker_time" in plan
        and "LessThanOrEqual(broker_time" in plan
    )


@pytest.mark.parametrize("timed", [True, False])
def test_repair_by_offset_handles_nulls_duplicates_and_gaps(
    spark, either_size, tmp_path, timed
):
    # All payloads are synthetic, including the malformed ones.
    archived = [
        (0, 3, 30, b"{}"),
        (0, 257, 30, b"{}"),
        (1, 2, 30, b"{}"),
        (None, 1, 30, b"{}"),
    ]
    missing = [
        (0, offset, 59.5, b"{}")
        for offset in (-(2**63), -257, -1, 0, 1, 2, 4, 9, 255, 256, 258, 2**63 - 1)
    ]
    missing += [
        (1, 3, None, None),
        (2, 3, -(10**10), b"\xff"),
        (2, 3, 10**9 + 0.5, b"{}"),
        (2, 3, None, b""),
    ]
    if not timed:
        missing = [
            (partition, offset, None, payload)
            for partition, offset, _, payload in missing
        ]
    null_id_messages = [(None, 2, None, b"{}"), (0, None, None, b"{}")]
    Archive(spark, str(tmp_path)).create().add_repaired(
        make_topic_df(spark, *archived, *archived, (0, 5, 30, b"{}"))
    )
    lake = Lake(spark, str(tmp_path))
    topic_df = make_topic_df(spark, *archived, *missing, *missing, *null_id_messages)
    assert rows(ingest.repair(lake, topic_df)) == rows(make_topic_df(spark, *missing))
    assert (
        ingest.repair(lake, topic_df).isEmpty()
        and ingest.repair(lake, make_topic_df(spark)).isEmpty()
    )


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(spark, tmp_path):
    day1, day2, day3 = (date(2024, 3, day) for day in (4, 5, 6))
    late = {"received_at": utc("2024-03-09")}
    logs_df = made_up.logs(
        spark,
        make_event(0),
        make_event(1, **late),
        make_event(DAY),
        make_event(DAY + 1, **late),
        make_event(2 * DAY),
    )
    table = upkeep.get_count_table(spark, str(tmp_path))
    upkeep.write_on_time_counts(table, logs_df)
    files_before = table.read([day1]).inputFiles()
    for _ in range(2):
        upkeep.backfill(table, logs_df.filter("log_id < 4"), day2, day3)
        assert [(row[0].date(), row[2]) for row in rows(table.read())] == [
            (day1, 1),
            (day2, 2),
        ]
    assert table.read([day1]).inputFiles() == files_before


def test_merge_load_is_idempotent_and_rejects_out_of_order_loads(spark, tmp_path):
    def merge(load_id: int, *events):
        table = upkeep.get_summary_table(spark, str(tmp_path))
        upkeep.merge_load(table, made_up.logs(spark, *events), load_id)
        return table

    files_before = (
        merge(1, make_event(0), make_event(DAY)).read([date(2024, 3, 5)]).inputFiles()
    )
    merge(2)
    merge(4, make_event(5, level="INFO", response_time_ms=70))
    table = merge(1, make_event(0), make_event(DAY))
    assert table.numbers() == [1, 2, 4]
    assert [row[2:] for row in rows(table.read())] == [
        (2, 1, 70, 1, 4),
        (1, 1, 5, 1, 1),
    ]
    assert table.read([date(2024, 3, 5)]).inputFiles() == files_before
    with pytest.raises(ValueError, match="load 3"):
        merge(3, make_event(0))


def test_retention_rewrites_only_partitions_with_expired_rows(spark, tmp_path):
    levels = {
        "01T00": "ERROR",
        "02T00": "ERROR",
        "03T11": None,
        "03T12": "INFO",
        "04T00": None,
    }
    events = [
        make_event(level=level, received_at=utc(f"2024-03-{time}"))
        for time, level in levels.items()
    ]
    table = upkeep.get_log_table(spark, str(tmp_path))
    table.replace_days(made_up.logs(spark, *events))
    unaffected_dates = [date(2024, 3, 2), date(2024, 3, 4)]
    files_before = set(table.read(unaffected_dates).inputFiles())

    cutoffs = ("2024-03-02", "2024-03-03T12:00")
    assert rows(upkeep.delete_expired_logs(table, *cutoffs)) == [
        (date(2024, 3, 1), "a", 1),
        (date(2024, 3, 3), "a", 1),
    ]
    assert [row[0] for row in rows(table.read())] == [1, 3, 4]
    assert set(table.read(unaffected_dates).inputFiles()) == files_before
    assert upkeep.delete_expired_logs(
        table, *cutoffs
    ).isEmpty() and table.numbers() == [0, 1]


def test_incremental_and_repeated_downsampling_matches_single_pass(
    spark, rough_dir, tmp_path
):
    history_df = to_history(read_table(spark, rough_dir, "request_count_docs"))
    tiers = [("2024-02-05", DAY), ("2024-02-12", HOUR)]
    table = SnapshotTable(spark, str(tmp_path), HISTORY_SCHEMA)
    table.replace(history_df)
    for step in ([("2024-02-05", HOUR)], tiers, tiers):
        upkeep.compact_history(table, step)
    assert rows(table.read()) == rows(downsample(history_df, tiers))
    with pytest.raises(ValueError, match="split"):
        downsample(history_df, [("2024-02-05T06:00", DAY)])


def test_sampling_depends_only_on_log_id(spark, rough_dir):
    logs_df = read_table(spark, rough_dir, "service_logs")
    subset_df = logs_df.filter("log_id > 9000").repartition(5)
    assert rows(upkeep.sample_logs(subset_df)) == [
        row for row in rows(upkeep.sample_logs(logs_df)) if row[0] > 9000
    ]


def test_emitter_publishes_events_and_records_counts_and_rejections(
    spark, rough_dir, tmp_path
):
    requests_df, catalog_df = (
        read_table(spark, rough_dir, name) for name in ("emit_requests", "scenarios")
    )
    emitter = EventEmitter(spark, FolderTopic(str(tmp_path / "topic")), str(tmp_path))
    events_df = emitter.serve(requests_df, catalog_df)
    published_df = decode(emitter.topic.read(spark))
    assert rows(published_df.select(*LOG_FIELDS)) == rows(events_df.select(*LOG_FIELDS))
    assert published_df.select(*MESSAGE_ID).distinct().count() == events_df.count()
    assert rows(emitter.published.read()) == rows(
        published_df.groupBy("service", "level").count()
    )
    processed_ids_df = (
        events_df.select("request_id")
        .distinct()
        .union(emitter.rejected.read().select("request_id"))
    )
    assert rows(processed_ids_df) == rows(requests_df.select("request_id"))

    repartitioned_df = synthesis.expand_requests(
        requests_df.repartition(7), catalog_df.repartition(2)
    )
    assert rows(repartitioned_df) == rows(events_df)


def test_events_are_not_counted_when_publish_fails(spark, tmp_path):
    emitter = EventEmitter(
        spark, Mock(**{"publish.side_effect": OSError}), str(tmp_path)
    )
    request = {
        "request_id": 1,
        "requested_at": made_up.START_TIME,
        "service": "api-gateway",
    }
    with pytest.raises(OSError):
        emitter.serve(
            made_up.make_dataframe(spark, "emit_requests", [request]),
            build_demo_catalog(spark),
        )
    assert emitter.published.read().isEmpty()


def test_generated_logs_have_fixed_rate_and_depend_only_on_seed(spark, monkeypatch):
    def generate(seed: int) -> list[dict]:
        return records(
            synthesis.generate_logs(
                build_demo_catalog(spark), 41, "2024-01-01T00:00:59", seed
            )
        )

    events = generate(1)
    assert [e["timestamp"][11:] for e in events] == ["00:00:59"] * 20 + [
        "00:01:00"
    ] * 20 + ["00:01:01"]
    monkeypatch.setattr(synthesis, "_EVENTS_PER_TASK", 1)
    assert generate(1) == events != generate(2)


def test_generated_stream_matches_batch_output(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    catalog_df = build_demo_catalog(spark)
    query = publish_stream(
        synthesis.generate_stream(catalog_df, seed=4),
        topic,
        str(tmp_path / "checkpoint"),
    )
    try:
        for _ in range(60):
            if query.awaitTermination(1) or any(
                progress.numInputRows for progress in query.recentProgress
            ):
                break
    finally:
        query.stop()
    first_second_df = synthesis.generate_logs(catalog_df, 20, "2024-01-01", seed=4)
    compared_fields = [field for field in LOG_FIELDS if field != "timestamp"]
    published_df = decode(topic.read(spark))
    assert set(rows(first_second_df.select(compared_fields))) <= set(
        rows(published_df.select(compared_fields))
    )
