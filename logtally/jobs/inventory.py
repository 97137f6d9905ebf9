"""Report on the indices in a store of count documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.utc import Instant
from logtally.operators.documents import (
    ERROR_INDEX_PATTERN,
    REQUEST_INDEX_PATTERN,
    summarize_indices,
)
from logtally.sources.stores import FolderStore, SearchStore


def report_indices(
    store: SearchStore | FolderStore,
    start: Instant | None = None,
    end: Instant | None = None,
    error_indices: str = ERROR_INDEX_PATTERN,
    request_indices: str = REQUEST_INDEX_PATTERN,
) -> DataFrame:
    """Read the error and request counts by index pattern and time range, and summarize each index."""

    def summarize_series(series: str, pattern: str, measure: str) -> DataFrame:
        summary = summarize_indices(store.read(pattern, measure, start, end), measure)
        return summary.select(F.lit(series).alias("series"), "*")

    return summarize_series("errors", error_indices, "error_count").union(
        summarize_series("requests", request_indices, "request_count")
    )
