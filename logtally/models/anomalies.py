"""Fit a baseline for each service and compute per-minute anomaly scores against it.

Each event has a categorical outcome for four aspects: its message pattern (the full message with numbers
masked), the transition from the previous pattern in the same minute, its status code, and its latency
bucket. Baseline outcome frequencies are estimated from historical logs.

Scores are measured in bits, per minute and aspect: under the baseline, the probability of the most
over-represented outcome occurring that often is at most ``2 ** -score``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import zero_if_null
from logtally.functions.grading import latency_bucket
from logtally.functions.text import mask_numbers
from logtally.functions.utc import MINUTE, floor_time
from logtally.operators.events import filter_named_services, filter_valid_events
from logtally.operators.ordered import in_slices
from logtally.operators.skew import lookup_join
from logtally.schema import LOG_ORDER

ASPECTS = ("message", "order", "status", "latency")

# Corresponds to a probability of about one in a million.
ANOMALY_THRESHOLD_BITS = 20.0

FEATURE_SCHEMA = (
    "service string, event_time timestamp, pattern bigint, status_code int, band_ms int"
)
SCORE_SCHEMA = (
    "service string, minute_start timestamp, events bigint, "
    + "".join(f"{aspect}_score double, " for aspect in ASPECTS)
    + "score double, cause string, unusual boolean"
)

_MINUTE_KEY = ("service", "minute_start")


@dataclass(frozen=True)
class ServiceBaseline:
    """Historical outcome counts (``seen``) and total trials (``tried``) per service and aspect."""

    outcomes: DataFrame
    totals: DataFrame


def extract_features(events: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    """Extract scoring features from timestamped events. ``tiebreak_cols`` orders events with equal timestamps."""
    pattern = F.xxhash64(mask_numbers("message")).alias("pattern")
    bucket = latency_bucket().alias("band_ms")
    return filter_named_services(events).select(
        *tiebreak_cols, "service", "event_time", pattern, "status_code", bucket
    )


def fit_baseline(logs: DataFrame) -> ServiceBaseline:
    """Compute each service's baseline outcome counts from the stored logs."""
    events = extract_features(filter_valid_events(logs), LOG_ORDER)
    counts = _count_outcomes(events, LOG_ORDER, ["service"]).withColumnRenamed(
        "count", "seen"
    )
    outcomes = materialize(counts, "habits")
    return ServiceBaseline(
        outcomes,
        outcomes.groupBy("service", "aspect").agg(F.sum("seen").alias("tried")),
    )


def score_minutes(
    events: DataFrame, tiebreak_cols: Sequence[str], habits: ServiceBaseline
) -> DataFrame:
    """Compute anomaly scores per service and minute from ``extract_features`` output.

    ``score`` is the highest aspect score, and ``cause`` names that aspect if the minute is ``unusual``. A
    service with no baseline has a null score and is flagged as ``unknown_service``.
    """
    counts = _count_outcomes(events, tiebreak_cols, _MINUTE_KEY)
    # Among outcomes with equal counts, only the rarest in the baseline affects the score. This limits
    # a minute of n events to sqrt(2n) rows per aspect, regardless of outcome cardinality.
    rarest_outcomes = (
        counts.join(habits.outcomes, ["service", "aspect", "outcome"], "left")
        .groupBy(*_MINUTE_KEY, "aspect", "count")
        .agg(
            F.min(zero_if_null("seen")).alias("seen"),
            F.sum("count").alias("all_counts"),
        )
    )
    aspect, count = F.col("aspect"), F.col("count")
    event_count = F.sum(F.when(aspect == "message", F.col("all_counts"))).over(
        Window.partitionBy(*_MINUTE_KEY)
    )
    outcome_stats = lookup_join(
        rarest_outcomes, habits.totals, ["service", "aspect"]
    ).withColumn("events", event_count)

    trials = F.col("events") - (aspect == "order").cast("int")
    expected = trials * (F.col("seen") + 0.5) / (F.col("tried") + 1)
    chernoff = (count * F.ln(count / expected) - (count - expected)) / math.log(2)
    score_bits = F.when(count <= expected, 0.0).otherwise(chernoff)
    minute_scores = outcome_stats.groupBy(*_MINUTE_KEY, "events").agg(
        *(
            F.max(F.when(aspect == name, score_bits)).alias(f"{name}_score")
            for name in ASPECTS
        )
    )

    score = F.greatest(*(f"{name}_score" for name in ASPECTS))
    is_anomaly = score.isNull() | (score > ANOMALY_THRESHOLD_BITS)
    causes = (F.when(F.col(f"{name}_score") == score, name) for name in ASPECTS)
    cause = F.when(is_anomaly, F.coalesce(*causes, F.lit("unknown_service")))
    return minute_scores.withColumns(
        {"score": score, "cause": cause, "unusual": is_anomaly}
    )


def _count_outcomes(
    events: DataFrame, tiebreak_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the event ``count`` grouped by ``keys``, aspect and ``outcome`` hash.

    Each event's predecessor is found within equal-sized slices, and outcomes are aggregated in the same
    pass. The first and last event of each slice are tagged so that cross-slice transitions can be added.
    """
    order_cols = ["event_time", *tiebreak_cols]
    entry = F.col("entry")
    previous = F.col("previous")
    same_service_minute = (previous.service == entry.service) & (
        previous.minute_start == entry.minute_start
    )
    transition = F.when(
        same_service_minute, F.xxhash64(previous.pattern, entry.pattern)
    )

    slice_window = Window.partitionBy("slice").orderBy("service", *order_cols)
    sequenced = (
        in_slices(events, ["service"], order_cols)
        .withColumn("minute_start", floor_time("event_time", MINUTE))
        .withColumn("entry", F.struct(*_MINUTE_KEY, "pattern"))
        .withColumns(
            {
                "previous": F.lag(entry).over(slice_window),
                "next": F.lead("pattern").over(slice_window),
            }
        )
    )
    boundary = F.when(
        previous.isNull() | F.isnull("next"),
        F.struct("slice", previous.isNull().alias("opens"), entry),
    )
    outcomes = (
        F.col("pattern"),
        transition,
        F.xxhash64("status_code"),
        F.xxhash64("band_ms"),
    )
    stack_args = [
        arg
        for name, outcome in zip(ASPECTS, outcomes)
        for arg in (F.lit(name), outcome)
    ]
    aspects = F.stack(F.lit(len(ASPECTS)), *stack_args).alias("aspect", "outcome")
    unpivoted = sequenced.select(*keys, boundary.alias("end"), aspects)
    counts = materialize(
        unpivoted.groupBy(*keys, "aspect", "outcome", "end").count(), "outcomes"
    )

    # The unpartitioned window processes at most two rows per slice.
    boundaries = counts.filter(
        F.col("end").isNotNull() & (F.col("aspect") == "message")
    ).select("end.*")
    starts = boundaries.withColumn(
        "previous", F.lag(entry).over(Window.orderBy("slice", F.desc("opens")))
    ).filter("opens")
    cross_slice_counts = starts.select(
        *(entry[key] for key in keys), F.lit("order"), transition, F.lit(1)
    )
    combined = (
        counts.drop("end")
        .union(cross_slice_counts)
        .filter(F.col("outcome").isNotNull())
    )
    return combined.groupBy(*keys, "aspect", "outcome").agg(
        F.sum("count").alias("count")
    )
