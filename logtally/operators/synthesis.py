"""Generate synthetic log events from the catalog, on request or in bulk for load tests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions import draws
from logtally.functions.columns import ColumnOrName, as_column, floor_div
from logtally.functions.text import is_null_or_empty
from logtally.functions.utc import Instant, add_seconds, at, wire_timestamp
from logtally.operators.catalog import (
    by_service,
    find_first_scenario,
    level_weight,
    with_service_number,
    with_scenarios,
)
from logtally.operators.skew import lookup_join
from logtally.session import fixed_partitions

MAX_BURST = 1000
EVENTS_PER_SECOND = 20

# HTTP status code for each outcome of an emit request.
OUTCOME_STATUS = {
    "service_required": 400,
    "unknown_service": 500,
    "unknown_action": 500,
    "accepted": 200,
}

_EVENTS_PER_TASK = 5_000_000


def burst_size(requested: ColumnOrName, max_size: int = MAX_BURST) -> Column:
    """Clamp the requested event count to between 1 and ``max_size``, defaulting to 1 if null."""
    requested = as_column(requested)
    return F.when(requested > 1, F.least(requested, F.lit(max_size))).otherwise(1)


def is_accepted() -> Column:
    """Return a predicate for requests that passed validation."""
    return F.col("outcome") == "accepted"


def validate_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate requests, adding ``outcome``, ``http_status``, the ``events`` count and the ``scenario``.

    An invalid request records the reason in ``outcome`` instead of raising an exception.
    """
    requested_scenario = find_first_scenario(lambda s: s.action == F.col("action"))
    has_service_and_action = ~is_null_or_empty("service") & ~is_null_or_empty("action")
    outcome = (
        F.when(is_null_or_empty("service"), "service_required")
        .when(F.isnull("scenarios"), "unknown_service")
        .when(~is_null_or_empty("action") & F.isnull("scenario"), "unknown_action")
        .otherwise("accepted")
    )
    statuses = (
        F.when(F.col("outcome") == name, code) for name, code in OUTCOME_STATUS.items()
    )
    return (
        with_scenarios(requests, catalog)
        .withColumn("scenario", F.when(has_service_and_action, requested_scenario))
        .withColumn("outcome", outcome)
        .withColumn("http_status", F.coalesce(*statuses))
        .withColumn(
            "events", F.when(is_accepted(), burst_size("burst_count")).otherwise(0)
        )
    )


def expand_requests(
    requests: DataFrame, catalog: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate events for the accepted requests, sampling a scenario per event if no action is given."""
    return expand_validated_requests(validate_requests(requests, catalog), seed)


def expand_validated_requests(validated: DataFrame, seed: int = 0) -> DataFrame:
    """Generate events like ``expand_requests``, but from the output of ``validate_requests``."""
    # Repartition before exploding, since each request can fan out to a thousand rows.
    accepted = validated.filter(is_accepted()).repartition(
        fixed_partitions(validated.sparkSession), "request_id"
    )
    timestamped = accepted.withColumn("timestamp", wire_timestamp("requested_at"))
    events = timestamped.withColumn(
        "event_no", F.explode(F.sequence(F.lit(1), "events"))
    )

    id_cols = ("request_id", "event_no")
    scenario_index = draws.bounded_int(
        draws.draw(seed, "scenario", *id_cols), F.size("scenarios")
    )
    scenario = F.coalesce("scenario", F.get("scenarios", scenario_index.cast("int")))
    resolved = events.withColumn("scenario", scenario)
    flattened = resolved.select(*id_cols, "timestamp", "service", "scenario.*")
    return flattened.select(
        *id_cols, "action", *_log_fields(draws.draw(seed, "latency", *id_cols))
    )


def generate_weighted_events(
    ticks: DataFrame, catalog: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate one event per ``event_id`` and ``event_time`` row of a batch or streaming DataFrame.

    The service is sampled uniformly. The scenario is then sampled by weight, using an array in
    which each scenario's index is repeated as many times as its weight.
    """
    weighted_indices = F.flatten(
        F.transform("scenarios", lambda scenario, i: F.array_repeat(i, scenario.weight))
    )
    services = with_service_number(
        by_service(catalog.withColumn("weight", level_weight()), "weight")
    )
    services = materialize(
        services.withColumn("tickets", weighted_indices), "weighted-services"
    )

    service_no = (
        draws.bounded_int(
            draws.draw(seed, "service", "event_id"), F.lit(max(services.count(), 1))
        )
        + 1
    )
    sample_index = draws.bounded_int(
        draws.draw(seed, "scenario", "event_id"), F.size("tickets")
    ).cast("int")
    joined = lookup_join(
        ticks.withColumn("service_no", service_no), services, ["service_no"], "inner"
    )
    return (
        joined.withColumn(
            "scenario", F.get("scenarios", F.get("tickets", sample_index))
        )
        .select(
            "event_id",
            wire_timestamp("event_time").alias("timestamp"),
            "service",
            "scenario.*",
        )
        .select(
            "event_id",
            "scenario_id",
            *_log_fields(draws.draw(seed, "latency", "event_id")),
        )
    )


def generate_logs(
    catalog: DataFrame,
    size: int,
    start: Instant,
    seed: int = 0,
    rate: int = EVENTS_PER_SECOND,
) -> DataFrame:
    """Generate ``size`` reproducible events, timestamped at ``rate`` per second from ``start``."""
    spark = catalog.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size // _EVENTS_PER_TASK
    )
    event_time = add_seconds(at(start), floor_div(F.col("event_id"), rate))
    ticks = (
        spark.range(0, size, 1, num_partitions)
        .toDF("event_id")
        .withColumn("event_time", event_time)
    )
    return generate_weighted_events(ticks, catalog, seed)


def generate_stream(
    catalog: DataFrame, seed: int = 0, rate: int = EVENTS_PER_SECOND
) -> DataFrame:
    """Generate an unbounded stream of ``rate`` events per second, timestamped with the current time."""
    ticks = (
        catalog.sparkSession.readStream.format("rate")
        .option("rowsPerSecond", rate)
        .load()
    )
    return generate_weighted_events(ticks.toDF("event_time", "event_id"), catalog, seed)


def compare_scenario_frequencies(
    events: DataFrame, catalog: DataFrame, size: int
) -> DataFrame:
    """Compare each scenario's expected and observed counts in a sample of ``size`` events."""
    observed = events.groupBy("scenario_id").agg(
        F.count("*").alias("events"),
        F.min("response_time_ms").alias("least_ms"),
        F.max("response_time_ms").alias("greatest_ms"),
    )
    events_per_service = size / max(catalog.select("service").distinct().count(), 1)
    share = level_weight() / F.sum(level_weight()).over(Window.partitionBy("service"))
    expected = catalog.select(
        "scenario_id", (share * events_per_service).alias("expected")
    )
    return expected.join(observed, "scenario_id", "left").fillna({"events": 0})


def _log_fields(latency_draw: Column) -> list[ColumnOrName]:
    latency = draws.between(latency_draw, "rt_min", "rt_max").alias("response_time_ms")
    return ["timestamp", "service", "level", "message", latency, "status_code"]
