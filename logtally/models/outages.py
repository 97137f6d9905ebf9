"""Train an outage classifier on incident tickets and score subsequent minutes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.grading import ALARM_THRESHOLD_PERCENT
from logtally.functions.utc import MINUTE, Instant, at
from logtally.operators.counts import group_by_bucket, traffic_aggs
from logtally.operators.events import filter_valid_events
from logtally.operators.incidents import truncate_start_to_minute

_LOOKBACK_SECONDS = 5 * MINUTE
_BACKGROUND_ERRORS = 2
_MAX_ITERATIONS = 20
_REGULARIZATION = 1e-3


def score_minutes(
    logs: DataFrame, incidents: DataFrame, train_before: Instant
) -> DataFrame:
    """Train on minutes before ``train_before`` and assign the rest an outage ``score`` from 0 to 1.

    The ``in_incident`` label is included for evaluation; later tickets never leak into training.
    """
    examples = materialize(build_minute_examples(logs, incidents), "outage-examples")
    is_training = F.col("minute_start") < at(train_before)
    score = _fit_score_expression(examples.filter(is_training)).alias("score")
    return examples.filter(~is_training).select(
        "service", "minute_start", "in_incident", score
    )


def build_minute_examples(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Build one example per service and minute, with an ``in_incident`` label and ``features``.

    The features use no future data: the current minute's errors, and the previous five minutes'
    errors in excess of a baseline rate and background noise. Tickets are unioned into the timeline,
    where the running maximum of their end times determines whether a minute is in an incident.
    """
    minutes = group_by_bucket(filter_valid_events(logs), MINUTE, "minute_start").agg(
        *traffic_aggs()
    )
    tickets = truncate_start_to_minute(incidents).select(
        "service",
        F.col("started_at").alias("minute_start"),
        "ended_at",
        F.isnull("ended_at").alias("is_open"),
    )
    service_window = Window.partitionBy("service").orderBy("second")
    running_window = service_window.rangeBetween(Window.unboundedPreceding, 0)
    latest_end = F.max("ended_at").over(running_window)
    in_incident = F.bool_or("is_open").over(running_window) | (
        latest_end > F.col("minute_start")
    )
    labelled = (
        minutes.unionByName(tickets, allowMissingColumns=True)
        .withColumn("second", F.unix_seconds("minute_start"))
        .withColumn("in_incident", in_incident.eqNullSafe(True))
        .filter(F.col("events").isNotNull())
    )

    lookback = service_window.rangeBetween(-_LOOKBACK_SECONDS, -1)
    excess = (
        F.sum(F.col("errors") - F.col("events") * ALARM_THRESHOLD_PERCENT / 100).over(
            lookback
        )
        - _BACKGROUND_ERRORS
    )
    features = F.array(F.log1p("errors"), F.log1p(F.greatest(excess, F.lit(0.0))))
    return labelled.select(
        "service", "minute_start", "errors", "in_incident", features.alias("features")
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression."""
    training = examples.select(
        array_to_vector("features").alias("features"),
        F.col("in_incident").cast("double").alias("label"),
    )
    if training.select("label").distinct().count() < 2:
        # Training needs both classes, so fall back to a score that increases with the error count.
        return F.col("errors") / (F.col("errors") + 1)
    model = LogisticRegression(maxIter=_MAX_ITERATIONS, regParam=_REGULARIZATION).fit(
        training
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
