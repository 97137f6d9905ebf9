"""Test streaming jobs across micro-batches, restarts and crashes."""

import random
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logtally.jobs import ingest
from logtally.models.anomalies import fit_baseline
from logtally.operators.catalog import build_demo_catalog
from logtally.sources import tables
from logtally.sources.datasets import stream_table, table_path
from logtally.sources.lake import Lake
from logtally.sources.topics import FolderTopic
from logtally.streaming import accounting, alerts, archive, boards, series
from tests import made_up
from tests.comparing import assert_same_rows, records, rows
from tests.crashing import crash_after
from tests.made_up import make_event, messages, timestamp_at

FILE_SINK_JOBS = [series.ClosedWindows]
TABLE_JOBS = [
    archive.LakeArchive,
    partial(archive.LakeArchive, file_format="parquet"),
    alerts.AnomalyScores,
    alerts.BaselineDeviations,
    alerts.ErrorBursts,
    alerts.ThresholdAlerts,
    alerts.WarningEscalations,
    boards.CatalogCheck,
    boards.LiveStats,
    boards.RecentFeed,
    boards.ServiceLiveness,
    series.DeduplicatedCounts,
    series.HourlyLatency,
    series.SlidingErrorRate,
]


class RestartHarness:
    """Run a job one batch at a time, simulating a restart with a new job instance and query per batch."""

    def __init__(self, spark, folder: Path, job):
        self.spark = spark
        self.topic = FolderTopic(str(folder / "topic"))
        self.job = partial(job, spark, str(folder / "job"))

    def send(self, *payloads, arrival=0):
        return self.deliver(messages(self.spark, *payloads, arrival=arrival))

    def deliver(self, batch_df):
        self.topic.deliver(batch_df)
        return self.job().catch_up(self.topic.read_stream(self.spark))


def with_static_input(spark, job):
    """Bind the job's static input, if it requires one."""
    history_df = made_up.logs(
        spark, make_event(level="ERROR"), *[make_event(level="INFO")] * 4
    )
    if job is alerts.AnomalyScores:
        return partial(job, habits=fit_baseline(history_df))
    if job is alerts.BaselineDeviations:
        return partial(job, history=history_df)
    if job is boards.CatalogCheck:
        return partial(job, catalog=build_demo_catalog(spark))
    return job


@pytest.mark.parametrize("job", FILE_SINK_JOBS + TABLE_JOBS)
def test_result_after_restarts_and_crash_matches_single_batch(spark, tmp_path, job):
    rng = random.Random(5)

    def make_batch(start: int):
        services = ["a", "a", "a", "auth-service", None]
        levels = ["ERROR", "ERROR", "ERROR", "WARN", None]
        events = [
            make_event(
                start + rng.randrange(55), rng.choice(services), rng.choice(levels)
            )
            for _ in range(200)
        ]
        return messages(spark, *events, b"{made-up and broken", arrival=start)

    # Batches overlap by less than the allowed lateness, so windows span batches and no event is late.
    harness = RestartHarness(spark, tmp_path, with_static_input(spark, job))
    harness.deliver(make_batch(0))
    if job in TABLE_JOBS:
        with crash_after(tables.CommitLog, "write"), pytest.raises(
            StreamingQueryException
        ):
            harness.deliver(make_batch(40))
    incremental_df = harness.deliver(make_batch(80))

    single_batch_job = harness.job.func(
        spark, str(tmp_path / "at-once"), **harness.job.keywords
    )
    expected = rows(single_batch_job.catch_up(harness.topic.read_stream(spark)))
    assert expected
    assert_same_rows(rows(incremental_df), expected)


def test_archive_is_partitioned_by_date_and_readable_as_lake(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, archive.LakeArchive)
    harness.send(
        make_event(0, message=""), make_event(86_400, message="two\nlines"), None
    )
    lake_path = Path(harness.job().path)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in lake_path.glob("*/*.json")
    }
    harness.send(make_event(1, message=None))
    assert len({file.parent for file in initial_mtimes}) == 3
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )

    lake = Lake(spark, str(lake_path))
    assert rows(lake.logs().select("message")) == [
        (None,),
        (None,),
        ("",),
        ("two\nlines",),
    ]
    with pytest.raises(ValueError, match="a stream writes"):
        lake.append(lake.lines())


def test_archive_repair_backfills_missing_offsets_idempotently(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, archive.LakeArchive)
    harness.send(make_event(0), None)
    lake = Lake(spark, harness.job().path)
    missing_df = messages(spark, make_event(0), make_event(86_400), None)
    original_contents = {
        file: file.read_bytes() for file in Path(lake.path).glob("*/*.json")
    }
    topic_df = harness.topic.read(spark).union(missing_df).union(missing_df)
    assert rows(ingest.repair(lake, topic_df)) == rows(missing_df)
    assert ingest.repair(lake, topic_df).isEmpty()
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    assert harness.send(make_event(1)).count() == lake.logs().count() == 6


def test_existing_output_without_checkpoint_is_rejected(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, boards.RecentFeed)
    harness.send(make_event(1))
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(ValueError, match="lacks the checkpoint"):
        boards.RecentFeed(spark, str(tmp_path / "restored")).catch_up(
            harness.topic.read_stream(spark)
        )


def test_audit_counts_each_row_once_and_isolates_bad_timestamps(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, accounting.AccountedCounts)
    harness.send(
        make_event(1),
        make_event(45),
        make_event(60),
        make_event(10**8),
        make_event(timestamp="soon"),
        arrival=40,
    )
    with crash_after(tables.UpsertTable, "upsert"), pytest.raises(
        StreamingQueryException
    ):
        harness.send(make_event(39.9), make_event(40), make_event(60.001), arrival=40)
    report_df = harness.send(make_event(41), arrival=41)
    assert rows(report_df) == [
        (1, "a", 5, 1, 1, 0, 3),
        (2, "a", 3, 0, 1, 1, 1),
        (3, "a", 1, 0, 0, 0, 1),
    ]
    assert rows(harness.job().counts.read()) == [
        (timestamp_at(0), "a", 1),
        (timestamp_at(40), "a", 3),
        (timestamp_at(60), "a", 1),
    ]


def test_burst_is_finalized_once_it_cannot_be_extended(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, alerts.ErrorBursts)
    harness.send(make_event(0), make_event(60), make_event(139))
    harness.send(make_event(89), make_event(90))
    assert [row[1:4] for row in rows(harness.job().closed_bursts.read())] == [
        (timestamp_at(0), timestamp_at(0), 1)
    ]
    bursts = [row[1:4] for row in rows(harness.send(make_event(110)))]
    assert bursts == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(60), timestamp_at(139), 4),
    ]
    assert harness.job().open_bursts.read().count() == 1


def test_window_is_written_exactly_once_after_closing(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, series.ClosedWindows)
    assert rows(harness.send(make_event(1), make_event(29.999))) == []
    assert rows(harness.send(make_event(2, level="INFO"), make_event(30))) == [
        (timestamp_at(0), "a", 2, 1)
    ]
    assert rows(harness.send(make_event(3))) == [(timestamp_at(0), "a", 2, 1)]


def test_sliding_windows_span_unix_epoch(spark, tmp_path):
    timestamps = ["1969-12-31T23:58:30", "1970-01-01T00:00:00"]
    windows_df = RestartHarness(spark, tmp_path, series.SlidingErrorRate).send(
        *(make_event(timestamp=ts) for ts in timestamps)
    )
    counts = [
        (start.minute, event_count) for start, _, event_count, *_ in rows(windows_df)
    ]
    assert counts == [(54, 1), (55, 1), (56, 2), (57, 2), (58, 2), (59, 1), (0, 1)]


def test_closed_window_state_is_evicted(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, series.SlidingErrorRate)
    harness.topic.deliver(
        messages(spark, *(make_event(3600 * hour + 30) for hour in range(20)))
    )
    query = harness.job().start(harness.topic.read_stream(spark), trigger_seconds=None)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [100, 5]


def test_count_is_emitted_only_on_change(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, series.CountVersions)
    harness.send(make_event(1), make_event(2), make_event(11))
    with crash_after(tables.AppendTable, "append"), pytest.raises(
        StreamingQueryException
    ):
        harness.send(make_event(3))
    history_df = harness.send(make_event(4, level="INFO"))
    versions = [row[1:] for row in rows(history_df)]
    assert versions == [
        (timestamp_at(0), "a", 2),
        (timestamp_at(10), "a", 1),
        (timestamp_at(0), "a", 3),
    ]
    assert len(harness.job().history.numbers()) == 2


def test_redelivered_messages_are_deduplicated(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, series.DeduplicatedCounts)
    same_payload_df = messages(spark, make_event(1), make_event(1))
    harness.deliver(same_payload_df.union(same_payload_df))
    harness.deliver(
        same_payload_df.union(messages(spark, make_event(500, level="INFO")))
    )
    assert rows(harness.deliver(same_payload_df)) == [
        (timestamp_at(0), "a", 2, 2),
        (timestamp_at(500), "a", 1, 0),
    ]


def test_message_behind_watermark_is_counted_while_window_is_open(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, series.DeduplicatedCounts)
    on_time_df = messages(spark, make_event(25))
    late_df = messages(spark, make_event(3))
    harness.deliver(on_time_df)
    harness.deliver(late_df.union(on_time_df))
    assert rows(harness.deliver(late_df)) == [
        (timestamp_at(0), "a", 1, 1),
        (timestamp_at(20), "a", 1, 1),
    ]


def test_late_rows_are_captured_using_monotonic_watermark(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, archive.LateRows)
    assert harness.send(make_event(-500), make_event(60)).isEmpty()
    with crash_after(tables.AppendTable, "append"), pytest.raises(
        StreamingQueryException
    ):
        harness.send(make_event(39), make_event(40))
    late_rows = records(harness.send(make_event(35, message="still late")))
    assert [row["event_time"] for row in late_rows] == [
        timestamp_at(39),
        timestamp_at(35),
    ]
    assert [row["watermark"] for row in late_rows] == [timestamp_at(40)] * 2
    assert b"still late" in late_rows[1]["payload"]


def test_alert_is_emitted_immediately_and_updated_in_place(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, alerts.ThresholdAlerts)
    assert rows(harness.send(*[make_event(1)] * 10)) == []
    assert rows(harness.send(make_event(2))) == [(timestamp_at(0), "a", 11, "warning")]
    assert rows(harness.send(*[make_event(3)] * 20)) == [
        (timestamp_at(0), "a", 31, "critical")
    ]


def test_deviation_is_retracted_when_error_rate_drops(spark, tmp_path):
    harness = RestartHarness(
        spark, tmp_path, with_static_input(spark, alerts.BaselineDeviations)
    )
    events = [make_event(1)] * 12 + [make_event(2, level="INFO")] * 17
    assert rows(harness.send(*events)) == [(timestamp_at(0), "a", 29, 12, 0.2)]
    assert rows(harness.send(make_event(3, level="INFO"))) == []


def test_escalations_evict_expired_events_from_state(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, alerts.WarningEscalations)
    harness.send(
        make_event(0, level="WARN"),
        make_event(0),
        make_event(10),
        make_event(10.001),
        make_event(500),
    )
    escalations_df = harness.send(make_event(501, level="WARN"), make_event(5))
    assert [row[2:] for row in rows(escalations_df)] == [
        ("a", timestamp_at(0), 1, timestamp_at(10))
    ]
    assert rows(harness.job().open_events.read().select("event_time")) == [
        (timestamp_at(500),),
        (timestamp_at(501),),
    ]


def test_service_liveness_times_out_when_absent_from_batch(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, boards.ServiceLiveness)
    harness.send(make_event(), make_event(level=None))
    assert rows(harness.send(None, arrival=600)) == [
        ("a", timestamp_at(0), None, timestamp_at(0), False)
    ]
    assert rows(harness.send(None, arrival=600.001)) == [
        ("a", timestamp_at(0), None, timestamp_at(0), True)
    ]


def test_snapshot_contains_counters_and_latest_events(spark, tmp_path):
    harness = RestartHarness(spark, tmp_path, boards.LiveStats)
    harness.send(
        *(make_event(message=f"new {n}", level="INFO") for n in range(40)), arrival=9
    )
    counters_df = harness.send(
        *(make_event(message=f"old {n}") for n in range(20)), arrival=1
    )
    assert ("total", None, 60, 33.3, True) in rows(counters_df)
    (record,) = harness.job().record().collect()
    assert (record.total, dict(record.by_service)) == (60, {"a": 60})
    assert dict(record.by_level) == {"ERROR": 20, "INFO": 40}
    latest_messages = [entry.message for entry in record.recent_logs]
    assert latest_messages == [f"new {n}" for n in range(39, -1, -1)] + [
        f"old {n}" for n in range(19, 9, -1)
    ]


def test_older_document_does_not_overwrite_newer_version(spark, tmp_path):
    def ingest_document(doc_id: int, service: str | None, error_count: int):
        bounds = {"window_start": made_up.START_TIME, "window_end": made_up.START_TIME}
        document = {
            "doc_id": doc_id,
            "index_name": "i",
            "service": service,
            "error_count": error_count,
            **bounds,
        }
        batch_df = made_up.make_dataframe(spark, "error_count_docs", [document])
        batch_df.write.mode("append").parquet(
            table_path(str(tmp_path), "error_count_docs")
        )
        job = series.CurrentCounts(spark, str(tmp_path / "job"))
        counts_df = job.catch_up(stream_table(spark, str(tmp_path), "error_count_docs"))
        return rows(counts_df.select("service", "doc_id", "error_count"))

    ingest_document(5, None, 9)
    assert ingest_document(3, None, 20) == [(None, 5, 9)]
    assert ingest_document(8, None, 1) == [(None, 8, 1)]
    assert ingest_document(1, "a", 4) == [(None, 8, 1), ("a", 1, 4)]
