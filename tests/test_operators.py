"""Test operators on skewed keys and edge cases against pure Python reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from logtally.operators import failures, graph, latency, ordered, precursors, skew
from tests import comparing, made_up
from tests.brute_force import components, group_by, percentile
from tests.comparing import assert_same_rows, rows
from tests.made_up import make_event, timestamp_at

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df) -> float:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    sizes = [size for _, size in rows(partition_ids_df.groupBy("task").count())]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    key = F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id"))
    return spark.range(0, 32_000, 1, 32).withColumn("key", key)


def test_lookup_join_distributes_hot_key_above_broadcast_threshold(spark):
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (10, "rare")], "key long, name string"
    )
    joined_df = skew.lookup_join(make_skewed_df(spark), lookup_df, ["key"])
    assert rows(joined_df.groupBy("name").count()) == [
        (None, 3199),
        ("hot", 28_800),
        ("rare", 1),
    ]
    assert largest_task_share(joined_df) < 0.33


def test_salted_join_distributes_hot_key(spark):
    salted_df = skew.with_salt(make_skewed_df(spark), "id")
    summary_df = salted_df.groupBy("key").agg(
        F.count("*").alias("size"), skew.salt_bitmask()
    )
    joined_df = skew.salted_join(salted_df, summary_df, ["key"])
    assert rows(joined_df.groupBy("size").count()) == [(1, 3200), (28_800, 28_800)]
    assert largest_task_share(joined_df) < 0.25


def test_slicing_distributes_hot_key(spark):
    assert (
        largest_task_share(ordered.in_slices(make_skewed_df(spark), ["key"], ["id"]))
        < 0.2
    )
    running_df = ordered.with_preceding_aggregates(
        make_skewed_df(spark), ["key"], ["id"], sums=["id"]
    )
    assert largest_task_share(running_df.filter("id_before >= 0")) < 0.2


def test_preceding_aggregates_carry_across_slices(spark):
    rng = random.Random(0)
    keys = ["hot"] * 9 + [None] * 9 + ["a"]
    data = [
        (rng.choice(keys), n, rng.choice([None, *range(-n, n)])) for n in range(400)
    ]
    expected = []
    for key, position, value in data:
        preceding = [
            v for k, p, v in data if k == key and p < position and v is not None
        ]
        expected.append(
            (key, position, value, value, sum(preceding), max(preceding, default=None))
        )
    input_df = spark.createDataFrame(
        data, "key string, position int, x int"
    ).withColumn("y", F.col("x"))
    result_df = ordered.with_preceding_aggregates(
        input_df, ["key"], ["position"], sums=["x"], maxima=["y"]
    )
    assert rows(result_df) == comparing.sort_rows(expected)


def test_peak_concurrency_slices_only_hourly_peaks(spark, monkeypatch, capsys):
    for name in ("in_slices", "materialize"):
        monkeypatch.setattr(
            latency, name, Mock(wraps=getattr(ordered, name)), raising=False
        )
    logs_df = made_up.logs(spark, *(make_event(second) for second in range(1, 7200, 6)))
    assert rows(latency.compute_peak_concurrency(logs_df)) == [
        ("a", 1200, 1, timestamp_at(0.995))
    ]
    assert latency.in_slices.call_args.args[0].count() == 2
    latency.materialize.call_args.args[0].explain()
    assert capsys.readouterr().out.count(" Exchange ") == 3


def test_short_request_is_shuffled_as_single_row(spark, monkeypatch):
    monkeypatch.setattr(latency, "_in_periods", Mock(wraps=latency._in_periods))
    logs_df = made_up.logs(
        spark,
        *(
            make_event(second, response_time_ms=ms)
            for second in range(100)
            for ms in (5, 5, 999)
        ),
    )
    assert rows(latency.compute_peak_concurrency(logs_df)) == [
        ("a", 300, 3, timestamp_at(-0.005))
    ]
    assert latency._in_periods.call_args_list[0].args[0].count() == 200


@pytest.mark.parametrize(
    "second", [3, 10, 3600, -int(made_up.START_TIME.timestamp()) - 10]
)
def test_short_request_end_time_is_exclusive(spark, second):
    ending = [(second, 1), (second, 999), (second, 1001)]
    starting = [(second + 1, 1000), (second + 2, 2000)]
    requests = {None: ending + starting, "busier": ending + starting * 2}
    events = [
        make_event(end, service, response_time_ms=ms)
        for service, timings in requests.items()
        for end, ms in timings
    ]
    assert rows(latency.compute_peak_concurrency(made_up.logs(spark, *events))) == [
        (None, 5, 3, timestamp_at(second - 0.001)),
        ("busier", 7, 4, timestamp_at(second)),
    ]


def test_peak_concurrency_carries_across_periods_with_nulls_duplicates_and_ties(spark):
    rng = random.Random(0)
    epoch = -int(made_up.START_TIME.timestamp()) * 10**6
    end_times = [
        base + second * 10**6
        for base in (0, epoch)
        for second in (-10, 0, 1, 10, 20, 3590, 3600, 7200)
    ]
    latencies = [None, -1, 0, 1, 1000, 9000, 10_000, 3_600_000, 2**31 - 1]
    services = [None, "", *["hot"] * 20, *map(str, range(30))]
    requests = [
        (
            rng.choice(services),
            rng.choice(end_times) + rng.choice([-1, 0, 0, 1]),
            rng.choice(latencies),
        )
        for _ in range(400)
    ]
    requests += requests[:40]
    events = [
        make_event(end / 1e6, service, response_time_ms=ms, log_id=1)
        for service, end, ms in requests
    ]
    invalid_events = [
        make_event(service="untimed", timestamp=timestamp)
        for timestamp in (None, "", "soon")
    ]

    expected = []
    for service, service_requests in group_by(
        [r for r in requests if (r[2] or 0) > 0], lambda r: r[0]
    ).items():
        intervals = [(end - 1000 * ms, end) for _, end, ms in service_requests]
        concurrency = {
            instant: sum(start <= instant < end for start, end in intervals)
            for instant, _ in sorted(intervals)
        }
        peak_at = max(concurrency, key=concurrency.get)
        expected.append(
            (
                service,
                len(service_requests),
                concurrency[peak_at],
                timestamp_at(peak_at / 1e6),
            )
        )
    assert rows(
        latency.compute_peak_concurrency(made_up.logs(spark, *events, *invalid_events))
    ) == comparing.sort_rows(expected)


GRAPHS = {
    "chain": list(pairwise(range(600))),
    "hub": [(2**62, -n) for n in range(600)] + [(5, 5), (6, 7), (7, 6)],
    "random": [tuple(random.Random(n).sample(range(900), 2)) for n in range(600)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_flood_fill_with_small_chunks(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 5)
    edges = GRAPHS[shape]
    labels = rows(
        graph.connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    by_label = group_by(labels, lambda row: row[1])
    actual = {
        label: [node for node, _ in members] for label, members in by_label.items()
    }
    assert all(label in members for label, members in actual.items())
    assert sorted(actual.values()) == sorted(
        map(sorted, components({n for e in edges for n in e}, edges))
    )


def test_global_outage_is_paired_across_tiles_and_forms_one_group(spark, monkeypatch):
    monkeypatch.setattr(failures, "_SERVICES_PER_TILE", 7)
    rng = random.Random(1)
    minutes = {
        f"s{n}": {63, *rng.sample(range(-70, 140), rng.randrange(4))} for n in range(60)
    }
    pairs = [(service, minute) for service in minutes for minute in minutes[service]]
    failing_df = spark.createDataFrame(pairs, "service string, minute long")
    expected = []
    for a, b in combinations(sorted(minutes), 2):
        intersection_size = len(minutes[a] & minutes[b])
        union_size = len(minutes[a] | minutes[b])
        expected.append(
            (
                a,
                b,
                intersection_size,
                len(minutes[a]),
                len(minutes[b]),
                intersection_size / union_size,
            )
        )
    assert_same_rows(rows(failures.find_co_failures(failing_df)), expected)
    assert Counter(
        row[2:] for row in rows(failures.find_failure_groups(failing_df))
    ) == {("s0", 60): 60}


def test_operators_handle_hot_minute_with_distinct_timestamps_and_latencies(spark):
    rng = random.Random(2)
    times = sorted(rng.sample(range(60_000_000), 600))
    latencies = rng.sample(range(1, 200_000), 600)
    levels = ["WARN", *rng.choices(["WARN", "ERROR"], [1, 150], k=599)]
    fields = list(zip(times, levels, latencies))
    logs_df = made_up.logs(
        spark,
        *(
            make_event(t / 1e6, "a", level, response_time_ms=ms)
            for t, level, ms in fields
        ),
    )

    expected_percentiles = tuple(
        percentile(latencies, percent) for percent in (50, 95, 99, 100)
    )
    assert [row[3:] for row in rows(latency.compute_daily_percentiles(logs_df))] == [
        expected_percentiles
    ]

    intervals = [(end - 1000 * ms, end) for end, _, ms in fields]
    peak = max(
        sum(start <= instant < end for start, end in intervals)
        for instant, _ in intervals
    )
    assert [row[:3] for row in rows(latency.compute_peak_concurrency(logs_df))] == [
        ("a", 600, peak)
    ]

    warning_ids = [n for n, level in enumerate(levels) if level == "WARN"]
    expected = [
        (n, max(w for w in warning_ids if w < n))
        for n in range(600)
        if n not in warning_ids
    ]
    assert (
        rows(
            precursors.match_preceding_warnings(logs_df).select(
                "log_id", "warning_log_id"
            )
        )
        == expected
    )


def test_overlap_graph_edge_count_is_linear_with_service_specific_failures(spark):
    minutes = F.explode(F.array(F.lit(-1), "id")).alias("minute")
    failing_df = spark.range(20_000).select(
        F.format_string("s%d", "id").alias("service"), minutes
    )
    assert (
        failures.build_overlap_graph(failing_df, overlap_percent=10)[1].count()
        < 2 * 20_000
    )
    assert rows(
        failures.find_failure_groups(failing_df)
        .select("group_name", "group_size")
        .distinct()
    ) == [("s0", 20_000)]


def test_global_outage_adds_no_candidate_pairs_below_overlap_threshold(spark):
    # Every service fails in minute -1, in at least five minutes unique to it, and in one shared with a single neighbour.
    unique_minutes = F.sequence(
        F.col("id") * 10, F.col("id") * 10 + 4 + F.col("id") % 3
    )
    minutes = F.concat(
        F.array(F.lit(-1), -2 - F.floor(F.col("id") / 2)), unique_minutes
    )
    timeline_df = spark.range(20_000).select(
        F.format_string("s%d", "id").alias("service"),
        F.col("id").alias("node"),
        F.lit(None).cast("long").alias("camp"),
        F.size(minutes).alias("minutes"),
        F.explode(minutes).alias("minute"),
    )
    pairs_df = failures.find_candidate_pairs(timeline_df, overlap_percent=10)
    assert sorted(map(tuple, pairs_df.collect())) == [
        (n, n + 1) for n in range(0, 20_000, 2)
    ]


def test_failure_origin_scores_are_unchanged_by_sharding(spark, monkeypatch):
    rng = random.Random(3)
    minutes = [
        (f"s{n}", minute) for n in range(20) for minute in rng.sample(range(8), 3)
    ]
    failing_df = spark.createDataFrame(minutes, "service string, minute long")
    expected = {
        row.service: row.score
        for row in failures.rank_failure_origins(failing_df, steps=3).collect()
    }
    monkeypatch.setattr(failures, "_TAKERS_PER_LANE", 2)
    assert {
        row.service: row.score
        for row in failures.rank_failure_origins(failing_df, steps=3).collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize(("end", "most", "percent"), [(72, 5, 60), (140, 30, 27)])
def test_failure_groups_include_edges_not_found_via_hubs(
    spark, monkeypatch, end, most, percent
):
    monkeypatch.setattr(failures, "_SERVICES_PER_TILE", 2)
    rng = random.Random(8)
    minutes = {
        f"s{n:03}": set(rng.sample(range(58, end), rng.randint(2, most)))
        for n in range(90)
    }
    groups = {service: {service} for service in minutes}
    for a, b in combinations(minutes, 2):
        if 100 * len(minutes[a] & minutes[b]) >= percent * len(minutes[a] | minutes[b]):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    failing_df = spark.createDataFrame(
        [(s, m) for s, service_minutes in minutes.items() for m in service_minutes],
        "service string, minute long",
    )
    assert rows(failures.find_failure_groups(failing_df, percent)) == [
        (s, len(minutes[s]), min(g), len(g)) for s, g in groups.items()
    ]
