"""Tests for monitor updates, late data, restarts and new runs. The malformed payloads are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logtally.session import SHUFFLE_PARTITIONS, overridden
from logtally.sources.results import read_results
from logtally.sources.tables import UpsertTable
from logtally.sources.topics import FolderTopic
from logtally.streaming.monitor import (
    MonitorConfig,
    read_counts,
    run_monitor,
    start_new_run,
    start_monitor,
)
from logtally.streaming.running import await_queries
from logtally.streaming.windows import Tolerance
from tests.comparing import rows
from tests.crashing import crash_after
from tests.made_up import make_event, messages, timestamp_at


@pytest.fixture
def config(tmp_path):
    paths = (
        str(tmp_path / name)
        for name in ("topic", "error-counts", "request-counts", "checkpoints")
    )
    return MonitorConfig(*paths, trigger_seconds=None)


def deliver(spark, config, *events, arrival=0):
    FolderTopic(config.source).deliver(messages(spark, *events, arrival=arrival))


def counts(spark, config) -> dict:
    """Return event counts keyed by (series, window start in seconds)."""
    count_rows = rows(
        read_counts(spark, config).select("series", "window_start", "events")
    )
    assert len(count_rows) == len({row[:2] for row in count_rows})
    return {
        (series, (start - timestamp_at(0)).total_seconds()): events
        for series, start, events in count_rows
    }


def run_monitor_step(spark, config, *events, arrival=0) -> dict:
    deliver(spark, config, *events, arrival=arrival)
    run_monitor(spark, config)
    return counts(spark, config)


def list_result_files(config) -> set[Path]:
    return {
        file for target in config.locations.values() for file in Path(target).rglob("*")
    }


@pytest.mark.parametrize(("single_pass", "final_errors"), [(False, 4), (True, 3)])
def test_counts_update_until_series_watermark_closes_window(
    spark, config, single_pass, final_errors
):
    config = replace(config, single_pass=single_pass)
    assert run_monitor_step(
        spark, config, make_event(1), make_event(2), b"{broken", None
    ) == {("errors", 0): 2, ("requests", 0): 2}
    assert (
        run_monitor_step(spark, config, make_event(3), make_event(60, level="INFO"))[
            ("errors", 0)
        ]
        == 3
    )
    # Only requests have advanced the watermark, so a separate error query still accepts the late error.
    assert run_monitor_step(
        spark,
        config,
        make_event(4),
        make_event(40, level="INFO"),
        make_event(39, level="INFO"),
    ) == {
        ("errors", 0): final_errors,
        ("requests", 0): 3,
        ("requests", 40): 1,
        ("requests", 60): 1,
    }


def test_stream_config_is_isolated_from_session_config(spark, config):
    session_overrides = {
        SHUFFLE_PARTITIONS: "5000",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    config = replace(config, request_target=None)
    with overridden(spark, session_overrides):
        run_monitor_step(spark, config, make_event(60))
        assert run_monitor_step(spark, config, make_event(1)) == {("errors", 60): 1}
        assert {
            name: spark.conf.get(name) for name in session_overrides
        } == session_overrides
    state_partitions = list(Path(config.checkpoint).glob("*/errors/state/0/[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism


def test_empty_batches_and_reruns_write_nothing(spark, config):
    counts_before = run_monitor_step(spark, config, make_event(1))
    files_before = list_result_files(config)
    run_monitor(spark, config)
    assert run_monitor_step(spark, config, b"not an event") == counts_before
    assert list_result_files(config) == files_before


def test_batch_replay_after_crash_is_idempotent(spark, config):
    run_monitor_step(spark, config, make_event(1))
    with crash_after(UpsertTable, "upsert"), pytest.raises(StreamingQueryException):
        run_monitor_step(spark, config, make_event(2))
    assert not spark.streams.active
    assert run_monitor_step(spark, config, make_event(3)) == {
        ("errors", 0): 3,
        ("requests", 0): 3,
    }


def test_new_run_resets_results_and_state_and_skips_backlog(spark, config):
    run_monitor_step(spark, config, make_event(1), make_event(500), arrival=1)
    deliver(spark, config, make_event(2), arrival=2)
    start_new_run(spark, config)
    assert counts(spark, config) == {}
    assert run_monitor_step(spark, config, make_event(3), arrival=3) == {
        ("errors", 0): 1,
        ("requests", 0): 1,
    }
    assert run_monitor_step(spark, config, make_event(4), arrival=4) == {
        ("errors", 0): 2,
        ("requests", 0): 2,
    }


def test_new_run_counts_new_messages_with_same_arrival_time_as_backlog(spark, config):
    deliver(spark, config, make_event(1), arrival=5)
    start_new_run(spark, config)
    deliver(spark, config, make_event(2), arrival=5)
    assert run_monitor_step(spark, config, make_event(3), arrival=6) == {
        ("errors", 0): 2,
        ("requests", 0): 2,
    }


def test_resume_fails_when_series_checkpoint_is_missing(spark, config, tmp_path):
    run_monitor_step(spark, config, make_event(1))
    partial_copy = tmp_path / "restored" / "run-000001"
    partial_copy.mkdir(parents=True)
    (partial_copy / "start.json").write_bytes(
        Path(config.checkpoint, "run-000001", "start.json").read_bytes()
    )
    with pytest.raises(ValueError, match="no checkpoint for the errors"):
        run_monitor(spark, replace(config, checkpoint=str(partial_copy.parent)))


def test_rows_dropped_by_watermark_are_logged(spark, config, caplog):
    config = replace(config, request_target=None)
    run_monitor_step(spark, config, make_event(10**8))
    assert "dropped" not in caplog.text
    run_monitor_step(spark, config, make_event(1), make_event(11))
    assert caplog.text.count("dropped 2 late rows") == 1


def test_new_run_starts_without_existing_results_or_messages(spark, config):
    start_new_run(spark, config)
    run_monitor(spark, config)
    assert counts(spark, config) == {}
    assert run_monitor_step(spark, config, make_event(1, level="WARN")) == {
        ("requests", 0): 1
    }


def test_resume_rejects_incompatible_config_changes(spark, config, tmp_path):
    run_monitor_step(spark, config, make_event(1))
    for change in (
        {"checkpoint": str(tmp_path / "other")},
        {"single_pass": True},
        {"window_seconds": 60},
    ):
        with pytest.raises(ValueError, match="start afresh"):
            run_monitor(spark, replace(config, **change))


def test_tolerance_prevents_far_future_events_from_advancing_watermark(spark, config):
    config = replace(config, request_target=None, tolerance=Tolerance(early_seconds=60))
    run_monitor_step(spark, config, make_event(1), make_event(10**8))
    assert run_monitor_step(spark, config, make_event(2)) == {("errors", 0): 2}


def test_run_ends_when_either_query_stops(spark, config):
    config = replace(config, trigger_seconds=1)
    queries = start_monitor(spark, config)
    deliver(spark, config, make_event(1))
    for query in queries:
        query.processAllAvailable()
    queries[1].stop()
    await_queries(queries, until_all_end=False)
    assert not spark.streams.active
    assert counts(spark, config) == {("errors", 0): 1, ("requests", 0): 1}


def test_read_results_matches_multiple_sites_by_wildcard(spark, config, tmp_path):
    run_monitor_step(spark, config, make_event(1))
    site_config = replace(
        config, error_target=f"{config.error_target}-site", request_target=None
    )
    run_monitor(spark, replace(site_config, checkpoint=str(tmp_path / "site")))
    results_df = read_results(spark, f"{config.error_target}*", "error_count")
    assert rows(results_df.select("index_name", "error_count")) == [
        ("error-counts", 1),
        ("error-counts-site", 1),
    ]
    with pytest.raises(FileNotFoundError):
        read_results(spark, str(tmp_path / "Error*"), "error_count")
