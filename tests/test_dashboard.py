"""Tests for dashboard chart parameters, ordering and nested aggregations."""

from datetime import timedelta

import pytest

from logtally.operators.counts import error_counts
from logtally.operators.dashboard import (
    View,
    build_error_chart,
    build_zero_filled_histogram,
    service_tree,
)
from tests import made_up
from tests.comparing import rows
from tests.made_up import START_TIME, make_event, timestamp_at


@pytest.fixture
def series(spark):
    events = (
        [make_event(125, "b")] * 31
        + [make_event(5, "b")] * 2
        + [make_event(15, "a")] * 11
    )
    return error_counts(
        made_up.logs(spark, *events, make_event(5, None), make_event(130, "a"))
    )


@pytest.mark.parametrize(
    ("span", "chosen", "width"),
    [
        (0, None, 10),
        (500, None, 10),
        (501, 0, 30),
        (86_400, -1, 1800),
        (10**9, None, 2_592_000),
        (500, 7, 7),
    ],
)
def test_bucket_width_is_derived_from_time_range_unless_specified(span, chosen, width):
    assert (
        View(START_TIME, START_TIME + timedelta(seconds=span), chosen).bucket_seconds
        == width
    )


def test_chart_has_one_ordered_series_per_service(series):
    chart = (
        build_error_chart(series, View(timestamp_at(0), timestamp_at(120), 60))
        .drop("bucket_start")
        .collect()
    )
    assert list(map(tuple, chart)) == [
        ("a", 11, "warning"),
        ("b", 2, "normal"),
        ("b", 31, "critical"),
    ]


@pytest.mark.parametrize(
    ("services", "where", "errors"),
    [(["b"], None, [2, 31]), ([], None, []), (None, "error_count > 5", [11, 31])],
)
def test_chart_applies_service_allowlist_and_filter(series, services, where, errors):
    chart = build_error_chart(
        series, View(timestamp_at(0), timestamp_at(120), 60, services, where)
    )
    assert [row.errors for row in chart.collect()] == errors


def test_histogram_includes_empty_buckets_and_counts_documents_from_all_services(
    series,
):
    histogram = build_zero_filled_histogram(
        series, View(timestamp_at(0), timestamp_at(120), 60, ["a"])
    )
    assert rows(histogram) == [
        (timestamp_at(0), 3, 11),
        (timestamp_at(60), 0, 0),
        (timestamp_at(120), 1, 0),
    ]


def test_service_tree_nests_top_services_by_rank(series):
    (bucket,) = service_tree(series, 3600, size=1).collect()
    assert (bucket.doc_count, list(map(tuple, bucket.services))) == (
        5,
        [(1, "a", 2, 12)],
    )
