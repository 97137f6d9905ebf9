"""End-to-end CLI tests, from event generation to chart output."""

import json
from collections import Counter

import pytest

from logtally.cli import build_parser, main
from logtally.jobs.ingest import CompactedLake
from logtally.plans.index import all_queries
from logtally.plans.outputs import OUTPUT_DIR_SETTING
from logtally.plans.settings import CHARTED_SERVICES
from logtally.sources.datasets import read_table
from logtally.sources.stores import open_store
from logtally.sources.topics import FolderTopic
from tests.comparing import records
from tests.made_up import make_event, messages, timestamp_at


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and reads back its output rows."""

    def run_command(*args) -> list[dict]:
        output = str(tmp_path_factory.mktemp("output") / "rows")
        main([*map(str, args), "--output", output], spark)
        return records(spark.read.parquet(output))

    return run_command


def test_end_to_end_pipeline_from_producers_to_chart_and_lake(spark, run, tmp_path):
    topic_arg = f"--topic={tmp_path / 'topic'}"
    main(["generate", topic_arg, "--size=600", "--start=2024-01-01"], spark)
    burst = run(
        "emit",
        "auth-service",
        "--action=db-timeout",
        "--count=40",
        topic_arg,
        "--folder",
        tmp_path,
    )
    assert [e["level"] for e in burst] == ["ERROR"] * 40

    path_args = [
        f"--{name}={tmp_path / name}" for name in ("errors", "requests", "checkpoint")
    ]
    main(["monitor", topic_arg, *path_args, "--once"], spark)
    chart = run("chart", tmp_path / "err*", "--start=2024-01-01", "--end=2124-01-01")
    stats = run("stream", "stats", tmp_path / "stats", topic_arg, "--once")
    counters = {row["name"]: row["events"] for row in stats}
    assert counters[None] == 640 and counters["ERROR"] == sum(
        row["errors"] for row in chart
    )
    assert run("show", "stats", tmp_path / "stats") == stats
    (snapshot,) = run("snapshot", tmp_path / "stats")
    assert (
        snapshot["total"]
        == sum(level["events"] for level in snapshot["by_level"])
        == 640
    )
    assert (len(snapshot["by_service"]), len(snapshot["recent_logs"])) == (3, 50)
    assert (
        len(run("peek-topic", topic_arg))
        == len(run("peek-results", tmp_path / "errors"))
        == 5
    )

    run("stream", "archive", tmp_path / "archive", topic_arg, "--once")
    try:
        result = run(
            "sql",
            tmp_path / "archive/lake",
            "SELECT count(*) AS n FROM logs_db.service_logs",
        )
    finally:
        spark.sql("DROP DATABASE logs_db CASCADE")
    assert result == [{"n": 640}]

    main(["monitor", topic_arg, *path_args, "--once", "--fresh"], spark)
    assert run("peek-results", tmp_path / "errors") == []
    previous_run_dirs = [
        f"{tmp_path}/{name}/run-000001" for name in ("checkpoint", "errors", "requests")
    ]
    assert [
        row["folder"] for row in run("reclaimable", tmp_path) if row["bytes"]
    ] == previous_run_dirs


def test_snapshot_is_empty_without_messages(run, tmp_path):
    assert run("snapshot", tmp_path) == [
        {"total": 0, "by_service": [], "by_level": [], "recent_logs": []}
    ]


def test_stream_applies_lateness_and_earliness_options(spark, run, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    options = [f"--topic={topic.path}", "--once", "--lateness=100", "--earliness=500"]
    for batch in (
        [make_event(400), make_event(501)],
        [make_event(299), make_event(300)],
    ):
        topic.deliver(messages(spark, *batch))
        counts = run("stream", "deduplicated-counts", tmp_path / "job", *options)
    assert [row["window_start"] for row in counts] == [
        timestamp_at(300),
        timestamp_at(400),
    ]
    with pytest.raises(SystemExit, match="no lateness"):
        run("stream", "stats", tmp_path / "stats", *options)


def test_folder_store_supports_index_report_chart_and_preview(
    spark, run, rough_dir, tmp_path
):
    open_store(spark, str(tmp_path)).load(
        read_table(spark, rough_dir, "error_count_docs")
    )
    range_args = ["--start=2024-01-30", "--end=2024-02-18"]
    expected = [
        row
        for row in run("query", "read_search_store", rough_dir)
        if row["series"] == "errors"
    ]
    assert run("indices", "--store", tmp_path, *range_args) == expected
    chart = run(
        "chart",
        tmp_path / "error-counts*",
        *range_args,
        "--interval=3600",
        "--services",
        *CHARTED_SERVICES,
    )
    assert chart == run("query", "error_status_dashboard", rough_dir)
    assert len(run("peek-results", tmp_path / "error-counts")) == 5


def test_lines_are_published_validated_repaired_and_compacted(spark, run, tmp_path):
    # The last line is deliberately truncated.
    lines = [
        json.dumps(make_event(1)),
        json.dumps(make_event(2, level="LOUD")),
        '{"service":',
    ]
    (tmp_path / "all.json").write_text("\n".join(lines))
    (tmp_path / "lake").mkdir()
    (tmp_path / "lake" / "some.json").write_text(lines[0])
    topic_arg = f"--topic={tmp_path / 'topic'}"

    main(["publish", str(tmp_path / "all.json"), topic_arg], spark)
    reasons = run("validate", tmp_path / "validated", topic_arg)
    assert reasons == [
        {"reason": "bad_level", "count": 1},
        {"reason": "not_object", "count": 1},
    ]
    assert [
        row["line_text"] for row in run("repair", tmp_path / "lake", topic_arg)
    ] == [lines[1]]
    main(["compact", str(tmp_path / "lake"), str(tmp_path / "table")], spark)
    assert CompactedLake(spark, str(tmp_path / "table")).events().count() == 2


def test_invalid_emit_request_exits_with_reason(run, tmp_path):
    with pytest.raises(SystemExit, match="unknown_action"):
        run(
            "emit",
            "auth-service",
            "--action",
            "refund",
            "--topic",
            tmp_path / "topic",
            "--folder",
            tmp_path,
        )


def test_queries_are_listed_with_descriptions_and_run_by_name(run, rough_dir, capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    assert len(run("query", "recent_log_feed", rough_dir)) == 50
    assert [len(row["actions"]) for row in run("services")] == [5, 5, 5]


def test_keep_option_persists_query_tables(spark, run, rough_dir, tmp_path):
    try:
        flattened_rows = run(
            "query", "list_service_actions", rough_dir, "--keep", tmp_path
        )
    finally:
        spark.conf.unset(OUTPUT_DIR_SETTING)
    listing = spark.read.parquet(str(tmp_path / "service-listing-*")).collect()
    assert {row.service: len(row.actions) for row in listing} == Counter(
        row["service"] for row in flattened_rows
    )


def test_default_locations_come_from_the_environment():
    parser = build_parser({"KAFKA_TOPIC": "logs", "ES_PORT": "9201"})
    args = parser.parse_args(["monitor", "--checkpoint=c"])
    assert (args.topic, args.errors) == (
        "kafka://kafka:9092/logs",
        "es://elasticsearch:9201/error-counts",
    )
