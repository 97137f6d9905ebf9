"""Table maintenance jobs: backfills, late-arriving loads, retention and sampling."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.folders import Folder, materialize
from logtally.functions import draws
from logtally.functions.grading import is_error
from logtally.functions.utc import (
    Instant,
    add_seconds,
    at,
    date_range,
    floor_time,
    instant,
    utc_date,
)
from logtally.operators.counts import (
    group_by_date,
    count_requests_and_errors,
    traffic_aggs,
)
from logtally.operators.documents import downsample
from logtally.operators.events import timed
from logtally.schema import ERROR, LATENESS_SECONDS, SCHEMAS, WARN, WINDOW_SECONDS
from logtally.sources.results import get_previous_runs
from logtally.sources.tables import DailyTable, SnapshotTable, detect_table

# Sampling weight per log level: a weight of N keeps one in N events.
SAMPLE_WEIGHTS = {ERROR: 1, WARN: 10}
DEFAULT_SAMPLE_WEIGHT = 100


def get_count_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of request and error counts per window and service, partitioned by window date."""
    schema = "window_start timestamp, service string, request_count bigint, error_count bigint"
    return DailyTable(spark, path, schema, utc_date("window_start"))


def write_on_time_counts(table: DailyTable, logs: DataFrame) -> None:
    """Write counts of the events that arrived before their window closed, as a live monitor would."""
    window_close = add_seconds(
        floor_time("event_time", WINDOW_SECONDS), WINDOW_SECONDS + LATENESS_SECONDS
    )
    table.replace_days(
        count_requests_and_errors(
            timed(logs).filter(F.col("received_at") < window_close)
        )
    )


def backfill(
    table: DailyTable, logs: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute counts for ``start_date`` through ``end_date`` from all logs. Other days are not rewritten."""
    events = timed(logs).filter(utc_date("event_time").between(start_date, end_date))
    table.replace_days(
        count_requests_and_errors(events), date_range(start_date, end_date)
    )


def get_summary_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the summary table per event date and service. Its commit numbers are the applied load ids."""
    schema = (
        "event_date date, service string, events bigint, errors bigint, max_ms int, "
        "first_load int, last_load int"
    )
    return DailyTable(spark, path, schema, F.col("event_date"))


def merge_load(table: DailyTable, logs: DataFrame, load_id: int) -> None:
    """Merge one load of logs into the summary, rewriting only the affected date partitions.

    The partitions and the load id are committed atomically, so the merge is idempotent.
    """
    if load_id in table.numbers():
        return
    if load_id < table.last_number():
        raise ValueError(
            f"load {load_id} comes after load {table.last_number()} was applied"
        )
    summary = group_by_date(timed(logs)).agg(
        *traffic_aggs(), F.max("response_time_ms").alias("max_ms")
    )
    updates = materialize(summary, "load-summary")
    updates = updates.withColumns(
        {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
    )
    agg_funcs = {
        "events": F.sum,
        "errors": F.sum,
        "max_ms": F.max,
        "first_load": F.min,
        "last_load": F.max,
    }
    merged = (
        table.read(table.days_of(updates))
        .unionByName(updates)
        .groupBy("event_date", "service")
        .agg(
            *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
        )
    )
    table.replace_days(merged, number=load_id)


def get_log_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the log table, partitioned by arrival date."""
    return DailyTable(
        spark, path, SCHEMAS["service_logs"], utc_date("received_at"), in_day_order=True
    )


def delete_expired_logs(
    table: DailyTable, errors_before: Instant, others_before: Instant
) -> DataFrame:
    """Delete errors and other events that arrived before their respective retention cutoffs.

    Only partitions up to the later cutoff are read, and only those with expired rows are rewritten.
    Returns the number of rows ``removed`` per arrival date and service.
    """
    cutoff = F.when(is_error(), at(errors_before)).otherwise(at(others_before))
    is_expired = F.col("received_at") < cutoff
    last_day = max(instant(errors_before), instant(others_before)).date()
    candidates = table.read(
        [day for day in table.days() if day <= last_day.isoformat()]
    )
    removed_counts = materialize(
        candidates.filter(is_expired)
        .groupBy(table.day.alias("received_date"), "service")
        .agg(F.count("*").alias("removed")),
        "expired",
    )
    affected_days = [
        row.received_date
        for row in removed_counts.select("received_date").distinct().collect()
    ]
    if affected_days:
        table.replace_days(table.read(affected_days).filter(~is_expired), affected_days)
    return removed_counts


def reclaimable(folder: Folder) -> Iterator[Folder]:
    """Recursively yield unreferenced folders: superseded writes, failed writes and previous runs.

    Nothing is deleted here; that is left to the storage owner.
    """
    if table := detect_table(folder):
        yield from (Folder(folder.spark, path) for path in table.replaced_folders())
    elif not folder.has("offsets"):
        # Skip streaming checkpoints and lake partitions, which never contain tables.
        names = [
            name
            for name in folder.names()
            if "=" not in name and (folder / name).is_folder()
        ]
        previous_runs = get_previous_runs(names)
        for name in names:
            yield from (
                [folder / name] if name in previous_runs else reclaimable(folder / name)
            )


def compact_history(table: SnapshotTable, tiers: Sequence[tuple[Instant, int]]) -> None:
    """Overwrite a stored count history with its downsampled form."""
    table.replace(downsample(table.read(), tiers))


def sample_logs(
    logs: DataFrame,
    weights: Mapping[str, int] = SAMPLE_WEIGHTS,
    default_weight: int = DEFAULT_SAMPLE_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``weight`` events, so that summing the weights estimates the original totals.

    Sampling depends only on an event's id and weight, so it is stable across reruns and added rows.
    """
    level_weights = (
        F.when(F.col("level") == level, weight) for level, weight in weights.items()
    )
    weighted = logs.withColumn(
        "weight", F.coalesce(*level_weights, F.lit(default_weight))
    )
    return weighted.filter(
        draws.bounded_int(draws.draw(seed, "sample", "log_id"), "weight") == 0
    )
