"""Model tests using held-out data, exact round trips and synthetic cases."""

import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtally.models import anomalies, forecast, levels, outages, rhythms, templates
from logtally.operators.events import timed
from logtally.plans.learning import queries as learning
from logtally.schema import LEVELS, LOG_ORDER
from logtally.session import SHUFFLE_PARTITIONS, overridden
from logtally.sources.datasets import read_table
from tests import made_up
from tests.brute_force import fetch, group_by, truncate_to_minute
from tests.comparing import assert_same_rows, sort_rows, records, rows, utc
from tests.made_up import make_event

VALID_LOGS_SQL = (
    "{{timed_logs}} WHERE service IS NOT NULL "
    "AND abs(epoch_us(event_time) - epoch_us(received_at)) <= 86400000000"
)
MARCH_START = datetime(2024, 3, 1)


def area_under_roc(scores, labels) -> float:
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def fill_template(template: str, parameters: list[str]) -> str:
    literals = template.split(templates.PLACEHOLDER)
    return "".join(
        text + value for text, value in zip(literals, [*parameters, ""], strict=True)
    )


def test_level_accuracy_is_near_status_code_baseline(spark, data_dir):
    assert_level_accuracy_near_baseline(spark, data_dir)


def test_level_accuracy_is_near_baseline_on_small_sample(spark, sample_dir):
    assert_level_accuracy_near_baseline(
        spark, str(Path(sample_dir).with_name("sf0.001"))
    )


def assert_level_accuracy_near_baseline(spark, data_dir):
    logs = fetch(data_dir, "{{logs}}")
    training = [e for e in logs if e.received_at < MARCH_START and e.level in LEVELS]
    level_by_status = {
        status: max(sorted(LEVELS), key=[e.level for e in events].count)
        for status, events in group_by(training, lambda e: e.status_code).items()
    }
    held_out = {e.log_id: e for e in logs if e.received_at >= MARCH_START}
    predictions = rows(learning.predict_log_level(spark, data_dir))
    assert [row[:2] for row in predictions] == sort_rows(
        (e.log_id, e.level) for e in held_out.values()
    )
    assert all(
        predicted in LEVELS and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )

    labeled = [
        (held_out[log_id], predicted)
        for log_id, level, predicted, _ in predictions
        if level in LEVELS
    ]
    accuracy = np.mean([e.level == predicted for e, predicted in labeled])
    baseline = np.mean(
        [e.level == level_by_status.get(e.status_code, "INFO") for e, _ in labeled]
    )
    assert accuracy >= baseline - 0.02


def test_level_classifier_prefers_informative_message_over_status_code(
    spark, sample_dir
):
    logs_df = read_table(spark, sample_dir, "service_logs")
    is_training = F.col("received_at") < utc("2024-03-01")
    model = levels.train_level_classifier(logs_df.where(is_training))
    predictions_df = levels.predict_levels(
        model, logs_df.where(~is_training & F.col("level").isin(*LEVELS))
    )
    # Some events are mislabelled, so use the catalog's level as ground truth.
    catalog = {s.message: s.level for s in fetch(sample_dir, "scenarios")}
    matches = [
        row["predicted_level"] == level
        for row in records(predictions_df.where("message IS NOT NULL"))
        for prefix, level in catalog.items()
        if row["message"].startswith(prefix)
    ]
    assert np.mean(matches) > 0.99


@pytest.mark.parametrize(
    ("seen", "guess"), [("WARN", "WARN"), ("INFO", "INFO"), ("debug", "INFO")]
)
def test_level_classifier_handles_one_or_zero_training_classes(spark, seen, guess):
    model = levels.train_level_classifier(
        made_up.logs(
            spark, *(make_event(level=seen, message=text) for text in "abcdef")
        )
    )
    unseen_df = made_up.logs(spark, make_event(service="new", message="never seen"), {})
    predictions = records(levels.predict_levels(model, unseen_df))
    assert [row["predicted_level"] for row in predictions] == [guess, "INFO"]


def test_outage_auc_is_near_error_count_baseline(spark, data_dir):
    tickets = group_by(
        fetch(data_dir, "{{tickets}} WHERE ended_at > started_at"), lambda t: t.service
    )
    events_by_minute = group_by(
        fetch(data_dir, VALID_LOGS_SQL),
        lambda e: (e.service, truncate_to_minute(e.event_time)),
    )
    one_minute = timedelta(minutes=1)
    labels = [
        (
            service,
            start,
            any(
                t.started_at - one_minute < start < t.ended_at for t in tickets[service]
            ),
        )
        for service, start in events_by_minute
        if start >= datetime(2024, 2, 29)
    ]
    scored = rows(learning.detect_incident_minutes(spark, data_dir))
    assert [row[:3] for row in scored] == sort_rows(labels)
    assert all(0 <= row[3] <= 1 for row in scored)

    error_counts = [
        sum(e.level == "ERROR" for e in events_by_minute[row[:2]]) for row in scored
    ]
    _, _, in_incident, scores = zip(*scored)
    assert (
        area_under_roc(scores, in_incident)
        >= area_under_roc(error_counts, in_incident) - 0.03
    )


def test_outage_scores_do_not_leak_future_tickets_or_logs(spark, sample_dir):
    logs_df, tickets_df = (
        read_table(spark, sample_dir, name) for name in ("service_logs", "incidents")
    )
    past_logs_df = (
        timed(logs_df).where(F.col("event_time") < utc("2024-03-01")).drop("event_time")
    )
    past_tickets_df = tickets_df.where(F.col("started_at") < utc("2024-02-29"))
    is_before_cutoff = F.col("minute_start") < utc("2024-03-01")
    full_scores_df = outages.score_minutes(logs_df, tickets_df, "2024-02-29").where(
        is_before_cutoff
    )
    past_only_scores_df = outages.score_minutes(
        past_logs_df, past_tickets_df, "2024-02-29"
    )
    assert_same_rows(
        rows(full_scores_df.drop("in_incident")),
        rows(past_only_scores_df.drop("in_incident")),
    )


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample_dir):
    logs = fetch(sample_dir, "{{timed_logs}} WHERE service IS NOT NULL")
    counts = Counter(
        (e.service, truncate_to_minute(e.event_time).replace(minute=0)) for e in logs
    )
    services = {
        service
        for service, hour in counts
        if datetime(2024, 2, 19) <= hour < MARCH_START
    }
    hours = [MARCH_START + timedelta(hours=n) for n in range(72)]
    result = rows(learning.forecast_hourly_requests(spark, sample_dir))
    assert [row[:3] for row in result] == sort_rows(
        (s, h, counts[s, h]) for s in services for h in hours
    )
    assert all(0 <= predicted < math.inf for *_, predicted in result)

    model_sse = sum((actual - predicted) ** 2 for *_, actual, predicted in result)
    baseline_sse = sum(
        (actual - counts[s, hour - timedelta(weeks=1)]) ** 2
        for s, hour, actual, _ in result
    )
    assert model_sse <= 0.75 * baseline_sse


def test_forecast_does_not_leak_future_data(spark, rough_dir):
    logs_df = read_table(spark, rough_dir, "service_logs")
    past_logs_df = (
        timed(logs_df).where(F.col("event_time") < utc("2024-03-01")).drop("event_time")
    )
    period = ("2024-02-19", "2024-03-01", "2024-03-04")
    full_forecast = rows(forecast.forecast_requests(logs_df, *period).drop("actual"))
    past_only_forecast = rows(
        forecast.forecast_requests(past_logs_df, *period).drop("actual")
    )
    assert_same_rows(full_forecast, past_only_forecast)
    assert all(0 <= predicted < math.inf for *_, predicted in full_forecast)


def test_services_are_assigned_to_nearest_centroid(spark, data_dir):
    events_by_service = group_by(fetch(data_dir, VALID_LOGS_SQL), lambda e: e.service)
    profiles = {
        service: np.bincount([e.event_time.hour for e in events], minlength=24)
        / len(events)
        for service, events in events_by_service.items()
        if len(events) >= 24
    }
    result = rows(learning.cluster_services_by_rhythm(spark, data_dir))
    assert [row[:2] for row in result] == sort_rows(
        (s, len(events_by_service[s])) for s in profiles
    )
    clusters = group_by(result, lambda row: row[2])
    assert list(clusters) == [1, 2, 3]
    centroids = {
        n: np.mean([profiles[row[0]] for row in members], axis=0)
        for n, members in clusters.items()
    }
    for service, _, cluster, distance in result:
        distances = {
            n: np.linalg.norm(profiles[service] - centroid)
            for n, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster])
        assert distance <= min(distances.values()) + 1e-6


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_few_distinct_profiles_yield_one_cluster_each(spark, kinds):
    hours = [0] * 40 + list(range(kinds))
    events = [
        make_event(3600 * hour, f"s{n:02}")
        for n, hour in enumerate(hours)
        for _ in range(24)
    ]
    result = rows(
        rhythms.cluster_profiles(rhythms.daily_profiles(made_up.logs(spark, *events)))
    )
    assert [row[2:] for row in result] == [(hour + 1, 0.0) for hour in hours]


def test_templates_and_parameters_reconstruct_all_messages(spark, data_dir):
    messages = {e.log_id: e.message for e in fetch(data_dir, "service_logs")}
    tagged = records(learning.mine_message_templates(spark, data_dir))
    reconstructed = {
        row["log_id"]: row["parameters"]
        and fill_template(row["template"], json.loads(row["parameters"]))
        for row in tagged
    }
    assert len(tagged) == len(messages) and reconstructed == messages
    mined_templates = {(row["template_id"], row["template"]) for row in tagged}
    assert (
        len(mined_templates)
        == len(dict(mined_templates))
        < len(set(messages.values())) / 20
    )


def test_templates_round_trip_whitespace_and_literal_placeholders(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b7",
        "<*>",
        "<",
        "*>",
        " ",
        "  ",
        "\t",
        "\n",
        "\r\n",
        "\n\t",
        "\n ",
        "\x0b",
        " ",
        "😀",
        "0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    texts.append("boom" + "\n\tat deep(1)" * 20_000)
    texts.append(" ".join(["word"] * 20_000) + "x" * 50_000)
    tagged_df = templates.tag_templates(
        made_up.logs(spark, *(make_event(message=text) for text in texts))
    )
    assert [
        fill_template(row["template"], row["parameters"]) for row in records(tagged_df)
    ] == texts


def test_template_placeholders_match_variable_length_text(spark):
    colours = "red green blue cyan grey pink teal plum gold".split()
    texts = [
        f"Painted the {colour} wall in {n} minutes"
        for colour in colours
        for n in range(30)
    ]
    texts += ["Painted the teal door", "Painted the other door", "Saw red at dawn"] * 5
    texts += ["Request refused because quota"] * 300
    texts += ["Request refused because somebody unplugged everything"]
    texts += [
        "Job crashed" + "\n\tat step.run(step.src)" * depth for depth in (1, 2, 40)
    ]
    tagged_df = templates.tag_templates(
        made_up.logs(spark, *(make_event(message=text) for text in texts))
    )
    examples = {
        row["template"]: row["parameters"] for row in reversed(records(tagged_df))
    }
    assert examples == {
        "Painted the <*> wall in <*> minutes": ["red", "0"],
        "Painted the <*> door": ["teal"],
        "Painted the other door": [],
        "Saw red at dawn": [],
        "Request refused because quota": [],
        "Request refused because <*>": ["somebody unplugged everything"],
        "Job crashed<*>": ["\n\tat step.run(step.src)"],
    }


def test_anomaly_scores_identify_causes_of_injected_anomalies(spark):
    def make_minute_events(
        minute: int, steps=("open", "work", "close"), service="a", **fields
    ) -> list[dict]:
        return [
            make_event(
                60 * minute + n, service, message=f"{steps[n % 3]} {n}", **fields
            )
            for n in range(30)
        ]

    baseline = anomalies.fit_baseline(
        made_up.logs(spark, *(e for n in range(60) for e in make_minute_events(n)))
    )
    live_df = made_up.logs(
        spark,
        *make_minute_events(0),
        *make_minute_events(1, steps=("open", "close", "work")),
        *make_minute_events(2, status_code=404),
        *make_minute_events(3, response_time_ms=9000),
        *make_minute_events(4, service="stranger"),
        *make_minute_events(5, service=None),
    )
    scores = records(
        anomalies.score_minutes(
            anomalies.extract_features(timed(live_df), LOG_ORDER), LOG_ORDER, baseline
        )
    )
    assert [row["events"] for row in scores] == [30] * 5
    causes = [row["cause"] if row["unusual"] else None for row in scores]
    assert causes == [None, "order", "status", "latency", "unknown_service"]


def test_anomaly_scores_detect_stack_trace_changes(spark):
    def make_crash_logs(minutes: int, frame: str):
        return made_up.logs(
            spark,
            *(
                make_event(2 * n, message=f"Crashed\n\tat {frame}({n})")
                for n in range(30 * minutes)
            ),
        )

    baseline = anomalies.fit_baseline(make_crash_logs(20, "usual"))
    for frame, is_anomalous in (("usual", False), ("elsewhere", True)):
        features_df = anomalies.extract_features(
            timed(make_crash_logs(1, frame)), LOG_ORDER
        )
        assert rows(
            anomalies.score_minutes(features_df, LOG_ORDER, baseline).select("unusual")
        ) == [(is_anomalous,)]


@pytest.mark.parametrize("size", [9, 400])
def test_anomaly_baseline_is_independent_of_partitioning(spark, size):
    rng = random.Random(size)
    logs_df = made_up.logs(
        spark,
        *(
            make_event(n // 2, rng.choice("aab"), message=rng.choice("xyz"))
            for n in range(size)
        ),
    )
    with overridden(spark, {SHUFFLE_PARTITIONS: "1"}):
        single_partition_rows = rows(anomalies.fit_baseline(logs_df).outcomes)
    assert rows(anomalies.fit_baseline(logs_df).outcomes) == single_partition_rows


def test_anomaly_scores_detect_high_error_minutes(spark, sample_dir):
    events = fetch(
        sample_dir,
        "(SELECT DISTINCT * FROM {{timed_messages}} WHERE service IS NOT NULL)",
    )
    events_by_minute = group_by(
        events, lambda e: (e.service, truncate_to_minute(e.event_time))
    )
    scores = records(learning.score_log_anomalies(spark, sample_dir))
    event_counts = {
        (row["service"], row["minute_start"]): row["events"] for row in scores
    }
    assert event_counts == {key: len(group) for key, group in events_by_minute.items()}

    scored = [row for row in scores if row["score"] is not None]
    labels = [
        sum(
            e.level == "ERROR"
            for e in events_by_minute[r["service"], r["minute_start"]]
        )
        > 10
        for r in scored
    ]
    assert area_under_roc([row["score"] for row in scored], labels) > 0.9
    assert np.mean([row["unusual"] for row in scored]) < 0.05
