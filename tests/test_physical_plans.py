"""Test physical plan properties that only matter at scale and are not covered by other tests."""

import io
from contextlib import redirect_stdout

import pytest

from logtally.plans.index import all_queries


@pytest.fixture
def plan(spark, rough_dir):
    """Return a function that renders a query's physical plan without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(name: str) -> str:
        with redirect_stdout(io.StringIO()) as output:
            all_queries()[name](session, rough_dir).explain()
        return output.getvalue()

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_log_messages", 0),
        ("search_logs", 0),
        ("recent_log_feed", 0),
        ("validate_emit_requests", 1),
        ("error_counts", 1),
        ("service_health_hourly", 1),
        ("slowest_requests", 1),
        ("week_over_week_change", 2),
        ("peak_concurrency", 4),
        ("last_warning_before_error", 5),
    ],
)
def test_shuffle_count_is_within_limit(plan, name, shuffles):
    assert plan(name).count(" Exchange ") <= shuffles


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("error_counts", "EqualTo(level,ERROR)"),
        ("request_counts", "ReadSchema: struct<timestamp:string,service:string>"),
        ("error_status_dashboard", "StringStartsWith(index_name,error-counts)"),
        ("error_status_dashboard", "GreaterThanOrEqual(window_start"),
        ("union_count_indices", "PartitionFilters: [isnotnull(index_name"),
        ("recent_log_feed", "TakeOrderedAndProject"),
        ("slowest_requests", "5, Partial"),
        ("top_error_patterns", "4, Partial"),
        ("validate_emit_requests", "BroadcastHashJoin"),
    ],
)
def test_plan_uses_pushdown_pruning_or_broadcast(plan, name, expected):
    assert expected in plan(name)


def test_filters_do_not_duplicate_payload_or_timestamp_parsing(plan):
    plan_text = plan("unified_error_history")
    assert plan_text.count("from_json(StructField(timestamp") == 1
    assert plan_text.count("as timestamp_ntz") == 2


@pytest.mark.parametrize(
    "name", ["refresh_saved_views", "incident_impact", "last_warning_before_error"]
)
def test_range_joins_avoid_nested_loops_and_cartesian_products(plan, name):
    assert not any(node in plan(name) for node in ("NestedLoop", "Cartesian"))
