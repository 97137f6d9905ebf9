"""Test queries with no SQL equivalent against pure Python reference implementations or error bounds."""

import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from logtally.plans.failures.queries import failure_origin_rank
from logtally.plans.health.queries import error_drift_alarms
from logtally.plans.lake.queries import sample_logs_by_level
from logtally.plans.latency.queries import stored_latency_summaries
from logtally.plans.live.queries import stream_approx_latency
from logtally.plans.messages.queries import approx_distinct_messages, message_families
from logtally.plans.traffic.queries import emit_requested_events, generate_weighted_logs
from tests.brute_force import (
    components,
    fetch,
    group_by,
    truncate_to_minute,
    percentile,
)
from tests.comparing import assert_same_rows, sort_rows, records, rows

MINUTE = timedelta(minutes=1)


def test_drift_alarms_match_sequential_cusum(spark, data_dir):
    expected = []
    for service, events in group_by(
        fetch(data_dir, "{{timed_logs}}"), lambda e: e.service
    ).items():
        cusum = alarm_count = 0
        for minute, minute_events in sorted(
            group_by(events, lambda e: truncate_to_minute(e.event_time)).items()
        ):
            cusum = max(
                0,
                cusum
                + 5 * sum(e.level == "ERROR" for e in minute_events)
                - len(minute_events),
            )
            if cusum > 150:
                alarm_count += 1
                expected.append((service, minute, alarm_count, cusum))
                cusum = 0
    assert expected
    assert rows(error_drift_alarms(spark, data_dir)) == sort_rows(expected)


def test_origin_rank_matches_pagerank_on_explicit_graph(spark, data_dir):
    failing = {
        (row.service, row.minute_start)
        for row in fetch(data_dir, "{{failing_minutes}}")
    }
    onsets = [
        (service, minute)
        for service, minute in failing
        if (service, minute - MINUTE) not in failing
    ]
    onset_counts = Counter(service for service, _ in onsets)
    edge_weights = {service: Counter() for service in onset_counts}
    for later_service, later_minute in onsets:
        for earlier_service, earlier_minute in onsets:
            if earlier_service != later_service and later_minute - earlier_minute in (
                MINUTE,
                2 * MINUTE,
            ):
                edge_weights[later_service][earlier_service] += 1
    assert any(edge_weights.values())

    scores = dict.fromkeys(onset_counts, 1 / len(onset_counts))
    for _ in range(20):
        contributions = Counter()
        for service, score in scores.items():
            weights = edge_weights[service] or Counter(onset_counts.keys())
            for target, weight in weights.items():
                contributions[target] += score * weight / weights.total()
        scores = {
            service: 0.15 / len(onset_counts) + 0.85 * contributions[service]
            for service in onset_counts
        }
    expected = sort_rows(
        (service, onset_counts[service], scores[service]) for service in onset_counts
    )
    assert_same_rows(rows(failure_origin_rank(spark, data_dir)), expected)


def test_message_families_match_connected_components_of_one_word_differences(
    spark, data_dir
):
    logs = fetch(data_dir, "service_logs")
    message_counts = Counter(
        tuple(e.message.split("\n")[0].split(" "))
        for e in logs
        if e.message is not None
    )
    wildcard_positions = [
        (words, position)
        for words in message_counts
        if len(words) >= 5
        for position in range(len(words))
    ]
    by_template = group_by(
        wildcard_positions,
        lambda entry: (entry[0][: entry[1]], entry[0][entry[1] + 1 :]),
    )
    edges = [
        (a, b)
        for entries in by_template.values()
        for (a, _), (b, _) in pairwise(entries)
    ]
    expected = [
        (
            min(" ".join(words) for words in family),
            " ".join(
                column[0] if len(set(column)) == 1 else "*" for column in zip(*family)
            ),
            len(family),
            sum(message_counts[words] for words in family),
        )
        for family in components(message_counts, edges)
    ]
    assert rows(message_families(spark, data_dir)) == sort_rows(expected)


def test_approx_distinct_message_counts_are_within_five_percent(spark, data_dir):
    logs = [e for e in fetch(data_dir, "{{timed_logs}}") if e.message is not None]
    logs_by_period = group_by(logs, lambda e: (e.service, e.event_time.date()))
    logs_by_period |= group_by(logs, lambda e: (e.service, None))
    estimates = rows(approx_distinct_messages(spark, data_dir))
    assert len(estimates) == len(logs_by_period)
    for service, day, event_count, estimate in estimates:
        exact = len({e.message for e in logs_by_period[service, day]})
        assert event_count == len(logs_by_period[service, day])
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_weekly_percentiles_from_summaries_are_within_one_percent(spark, data_dir):
    logs = fetch(data_dir, "{{timed_logs}} WHERE response_time_ms >= 0")
    logs_by_week = group_by(
        logs,
        lambda e: (e.service, e.event_time.date() - timedelta(e.event_time.weekday())),
    )
    estimates = rows(stored_latency_summaries(spark, data_dir))
    assert len(estimates) == len(logs_by_week)
    for service, week_start, latency_count, *values in estimates:
        latencies = [e.response_time_ms for e in logs_by_week[service, week_start]]
        assert latency_count == len(latencies)
        assert values == pytest.approx(
            [percentile(latencies, p) for p in (50, 95, 99)], rel=0.01
        )
        assert values == sorted(values)


def test_streaming_percentiles_are_within_one_percentile_rank(spark, data_dir):
    events = fetch(data_dir, "{{timed_messages}} WHERE response_time_ms >= 0")
    events_by_hour = group_by(
        events,
        lambda e: (truncate_to_minute(e.event_time).replace(minute=0), e.service),
    )
    estimates = rows(stream_approx_latency(spark, data_dir))
    assert len(estimates) == len(events_by_hour)
    for hour, service, latency_count, *values in estimates:
        latencies = [e.response_time_ms for e in events_by_hour[hour, service]]
        assert latency_count == len(latencies)
        assert values == sorted(values)
        for percent, value in zip((50, 95, 99), values):
            assert (
                percentile(latencies, percent - 1)
                <= value
                <= percentile(latencies, percent + 1)
            )


def test_stratified_sample_matches_per_level_rates(spark, data_dir):
    logs = fetch(data_dir, "service_logs")
    weights = {"ERROR": 1, "WARN": 10}
    population = {
        (e.log_id, e.service, e.level, weights.get(e.level, 100)) for e in logs
    }
    sample = rows(sample_logs_by_level(spark, data_dir))
    assert {row for row in population if row[3] == 1} <= set(sample) <= population
    for stratum_key in (lambda row: (row[3],), lambda row: (row[3], row[1])):
        sample_counts = Counter(map(stratum_key, sample))
        for key, size in Counter(map(stratum_key, population)).items():
            assert abs(sample_counts[key] - size / key[0]) <= 5 + 5 * math.sqrt(
                size / key[0]
            )


def test_generated_logs_match_weighted_distribution(spark, data_dir):
    log_count = len(fetch(data_dir, "service_logs"))
    scenarios_by_service = group_by(fetch(data_dir, "scenarios"), lambda s: s.service)
    report = {
        row["scenario_id"]: row
        for row in records(generate_weighted_logs(spark, data_dir))
    }
    assert sum(row["events"] for row in report.values()) == log_count
    for scenarios in scenarios_by_service.values():
        weights = [
            {"INFO": 60, "WARN": 25, "ERROR": 15}.get(s.level, 10) for s in scenarios
        ]
        for scenario, weight in zip(scenarios, weights):
            row = report.pop(scenario.scenario_id)
            assert row["expected"] == pytest.approx(
                log_count / len(scenarios_by_service) * weight / sum(weights)
            )
            assert abs(row["events"] - row["expected"]) <= 6 + 6 * math.sqrt(
                row["expected"]
            )
            if row["events"]:
                assert (
                    scenario.rt_min
                    <= row["least_ms"]
                    <= row["greatest_ms"]
                    <= scenario.rt_max
                )
            else:
                assert row["least_ms"] is row["greatest_ms"] is None
    assert not report


def test_emitted_events_match_accepted_requests(spark, data_dir):
    scenarios = {(s.service, s.action): s for s in fetch(data_dir, "scenarios")}
    valid_keys = scenarios.keys() | {(service, None) for service, _ in scenarios}
    events_by_request = group_by(
        records(emit_requested_events(spark, data_dir)), lambda e: e["request_id"]
    )
    for request in fetch(data_dir, "emit_requests"):
        has_scenario = (request.service, request.action or None) in valid_keys
        expected_count = (
            min(max(request.burst_count or 1, 1), 1000)
            if request.service and has_scenario
            else 0
        )
        events = events_by_request.pop(request.request_id, [])
        assert [e["event_no"] for e in events] == list(range(1, expected_count + 1))
        for e in events:
            scenario = scenarios[request.service, request.action or e["action"]]
            assert e["timestamp"] == request.requested_at.isoformat(timespec="seconds")
            for field in ("service", "action", "level", "message", "status_code"):
                assert e[field] == getattr(scenario, field)
            assert scenario.rt_min <= e["response_time_ms"] <= scenario.rt_max
        if expected_count == 1000 and not request.action:
            action_counts = Counter(e["action"] for e in events)
            actions = [
                action for service, action in scenarios if service == request.service
            ]
            assert all(
                abs(action_counts[action] - expected_count / len(actions)) < 80
                for action in actions
            )
    assert not events_by_request
