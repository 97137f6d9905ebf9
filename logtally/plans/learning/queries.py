"""Models trained on the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.utc import at
from logtally.models import anomalies, forecast, levels, outages, rhythms, templates
from logtally.plans.outputs import new_output_folder
from logtally.plans.replay import stream_backlog
from logtally.sources.datasets import read_table
from logtally.streaming.alerts import AnomalyScores


def predict_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a log level classifier on February's events and score later ones to find missing or incorrect levels."""
    logs_df = read_table(spark, data_dir, "service_logs")
    is_training = F.col("received_at") < at("2024-03-01")
    model = levels.train_level_classifier(logs_df.filter(is_training))
    predictions_df = levels.predict_levels(model, logs_df.filter(~is_training))
    return predictions_df.select("log_id", "level", "predicted_level", "confidence")


def detect_incident_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past incident tickets and score outage likelihood per service and minute after the cutoff."""
    logs_df = read_table(spark, data_dir, "service_logs")
    return outages.score_minutes(
        logs_df, read_table(spark, data_dir, "incidents"), "2024-02-29"
    )


def forecast_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each service's hourly requests over a three-day horizon and compare them with actuals."""
    logs_df = read_table(spark, data_dir, "service_logs")
    return forecast.forecast_requests(
        logs_df, start="2024-02-19", cutoff="2024-03-01", end="2024-03-04"
    )


def cluster_services_by_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services by daily activity profile into three clusters that can share alert settings."""
    return rhythms.cluster_profiles(
        rhythms.daily_profiles(read_table(spark, data_dir, "service_logs"))
    )


def mine_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's mined message template, with its parameter values as a JSON array."""
    tagged_df = templates.tag_templates(read_table(spark, data_dir, "service_logs"))
    parameters_json = F.to_json("parameters").alias("parameters")
    return tagged_df.select(
        "log_id", "service", "template_id", "template", parameters_json
    )


def score_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline per service from the lake and compute per-minute anomaly scores on the topic."""
    baseline = anomalies.fit_baseline(read_table(spark, data_dir, "service_logs"))
    job = AnomalyScores(spark, new_output_folder(spark, "anomalies"), habits=baseline)
    return job.catch_up(stream_backlog(spark, data_dir))
