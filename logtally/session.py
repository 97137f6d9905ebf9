"""SparkSession creation, recommended settings and configuration helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings do not affect query results; any session returns the same rows.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_override_lock = threading.RLock()


def build_session(
    app_name: str = "logtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``settings`` or spark-submit."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def is_local(master: str) -> bool:
    """Return whether ``master`` is single-process local mode. ``local-cluster`` is not: it has separate executors."""
    return master.partition("[")[0] == "local"


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution cannot size, such as streaming state.

    On a cluster, use the session's shuffle partition setting. In local mode, cap it at the default
    parallelism, since having more partitions than cores only creates more files.
    """
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    sc = spark.sparkContext
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local(sc.master)
        else shuffle_partitions
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
