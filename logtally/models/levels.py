"""Predict an event's log level from its other fields to impute missing levels and detect incorrect ones.

A single multinomial logistic regression is used regardless of data size. The prior favors the status
code: its weights are only weakly regularized, while those for message words, service and latency bucket
are shrunk toward zero unless enough events support them.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.grading import has_valid_level, latency_bucket
from logtally.functions.text import mask_numbers
from logtally.schema import LEVELS

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_FEATURES = 1 << 14
_MAX_ITERATIONS = 30
# The inverse variance of each weight's prior, and the factor by which the status code's prior is wider.
_PRIOR_PRECISION = 4.0
_STATUS_SCALE = 4


def train_level_classifier(logs: DataFrame) -> LogisticRegressionModel:
    """Fit the model on all events that have one of the three valid levels.

    Events with the same label and terms after number masking are aggregated into one weighted example, so
    the optimizer iterates over those instead of the raw logs. The weight is logarithmic in the event
    count because events in a burst are not independent observations.
    """
    label = (F.array_position(F.lit(list(LEVELS)), F.col("level")) - 1).alias("label")
    weight = F.log2(1 + F.count("*")).alias("weight")
    observed = (
        logs.filter(has_valid_level())
        .groupBy(label, _feature_terms().alias("terms"))
        .agg(weight)
    )
    # Examples with no terms contribute no gradient, but ensure every class is present even with few events.
    placeholders = logs.sparkSession.range(0, len(LEVELS), 1, 1).select(
        "id", F.array().cast("array<string>"), F.lit(1)
    )
    examples = materialize(observed.union(placeholders), "level-examples")
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        maxIter=_MAX_ITERATIONS,
        regParam=_PRIOR_PRECISION / examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        fitIntercept=False,
    )
    return estimator.fit(_with_features(examples))


def predict_levels(model: LogisticRegressionModel, events: DataFrame) -> DataFrame:
    """Add ``predicted_level`` and ``confidence`` without a shuffle. Events with no known features get INFO."""
    scored = model.transform(
        _with_features(events.withColumn("terms", _feature_terms()))
    )
    confidence = F.array_max("chances")
    label = F.array_position("chances", confidence).cast("int")
    return scored.withColumn("chances", vector_to_array("probability")).select(
        *events.columns,
        F.element_at(F.lit(list(LEVELS)), label).alias("predicted_level"),
        confidence.alias("confidence"),
    )


def _feature_terms() -> Column:
    words = F.array_distinct(
        F.split(mask_numbers(F.lower(F.coalesce("message", F.lit("")))), r"\s+")
    )
    status = F.concat_ws(" ", F.lit("status code"), F.col("status_code").cast("string"))
    service = F.concat_ws(" ", F.lit("service name"), "service")
    latency = F.concat_ws(" ", F.lit("latency band"), latency_bucket().cast("string"))
    return F.concat(
        words, F.array(service, latency), F.array_repeat(status, _STATUS_SCALE)
    )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(df)
