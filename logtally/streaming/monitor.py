"""Streaming monitor that maintains error and request counts per service and window from the log topic.

Checkpoints and results are both versioned by run number, which keeps them in sync. Batch IDs restart
at zero with a new checkpoint, so existing result tables would treat new batches as replays. Starting
the monitor resumes the latest run; only ``start_new_run`` begins another.
"""

import json
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtally.folders import Folder
from logtally.schema import TRIGGER_SECONDS, WINDOW_SECONDS
from logtally.sources.results import (
    ResultFolder,
    Target,
    get_latest_run_number,
    open_target,
    read_results,
    run_name,
)
from logtally.sources.topics import open_topic
from logtally.streaming.running import (
    BatchHandler,
    start_query,
    await_queries,
    write_changes,
)
from logtally.streaming.windows import (
    Tolerance,
    all_events,
    count_requests_and_errors,
    count_windows,
    error_events,
)

_MEASURES = {"errors": "error_count", "requests": "request_count"}
_EVENT_SELECTORS = {"errors": error_events, "requests": all_events}
_START_METADATA_FILE = "start.json"
_IMMUTABLE_RUN_SETTINGS = ("window_seconds", "single_pass")


@dataclass(frozen=True)
class MonitorConfig:
    """Source, target and timing settings for the monitor.

    ``source`` is ``kafka://host:port/topic`` or a directory. A target is ``es://host:port/index``, a
    directory, or None to disable that series. If ``trigger_seconds`` is None, the monitor processes
    the backlog and stops.

    By default each series has its own checkpoint and watermark, so a late event can be counted as an
    error but dropped from the request count. With ``single_pass``, one query writes both series: the
    topic is read and parsed once, and errors never exceed requests. Changing ``single_pass`` or
    ``window_seconds`` requires a new run.
    """

    source: str
    error_target: str | None
    request_target: str | None
    checkpoint: str
    window_seconds: int = WINDOW_SECONDS
    tolerance: Tolerance = Tolerance()
    trigger_seconds: int | None = TRIGGER_SECONDS
    max_per_batch: int | None = None
    single_pass: bool = False

    def __post_init__(self):
        if not self.locations:
            raise ValueError("the monitor needs at least one target")

    @property
    def locations(self) -> dict[str, str]:
        """The target location of each enabled series."""
        targets = {"errors": self.error_target, "requests": self.request_target}
        return {series: location for series, location in targets.items() if location}


def run_monitor(spark: SparkSession, config: MonitorConfig) -> None:
    """Run the monitor until any query stops or, with no trigger interval, until all have processed the backlog."""
    await_queries(
        start_monitor(spark, config), until_all_end=config.trigger_seconds is None
    )


def start_monitor(spark: SparkSession, config: MonitorConfig) -> list[StreamingQuery]:
    """Start the monitor in the background, creating its tables or resuming from its checkpoints."""
    run = _resolve_run(spark, config)
    run_dir = Folder(spark, config.checkpoint) / run_name(run)
    topic = open_topic(config.source, config.max_per_batch)
    messages = topic.read_stream(spark, _read_start_metadata(run_dir)["position"])
    handlers = {
        series: target.open_run(run).upsert
        for series, target in _open_targets(spark, config).items()
    }
    writers = (
        _build_single_pass_writer if config.single_pass else _build_series_writers
    )(messages, handlers, config)
    with ExitStack() as on_failure:
        queries = []
        for name, writer in writers.items():
            queries.append(start_query(writer, run_dir / name, config.trigger_seconds))
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def start_new_run(spark: SparkSession, config: MonitorConfig) -> None:
    """Create a run with empty results and no checkpoints, skipping the backlog. The monitor must be stopped."""
    targets = _open_targets(spark, config).values()
    last_run = _get_latest_run(Folder(spark, config.checkpoint))
    run = 1 + max(last_run, *(target.last_run() for target in targets))
    _write_start_metadata(
        spark, config, run, open_topic(config.source).end_position(spark)
    )
    for target in targets:
        target.open_run(run)


def read_counts(spark: SparkSession, config: MonitorConfig) -> DataFrame:
    """Return the union of the enabled series, with the count in ``events`` and the series name in ``series``."""
    series_dfs = []
    for series, target in _open_targets(spark, config).items():
        if isinstance(target, ResultFolder):
            counts = target.read()
        else:
            counts = read_results(spark, config.locations[series], target.measure).drop(
                "index_name"
            )
        series_dfs.append(
            counts.select(F.lit(series).alias("series"), "*").withColumnRenamed(
                target.measure, "events"
            )
        )
    return reduce(DataFrame.unionByName, series_dfs)


def _open_targets(spark: SparkSession, config: MonitorConfig) -> dict[str, Target]:
    return {
        s: open_target(spark, location, _MEASURES[s])
        for s, location in config.locations.items()
    }


def _get_latest_run(checkpoint_root: Folder) -> int:
    return get_latest_run_number(
        [
            name
            for name in checkpoint_root.names()
            if (checkpoint_root / name).has(_START_METADATA_FILE)
        ]
    )


def _resolve_run(spark: SparkSession, config: MonitorConfig) -> int:
    """Return the latest run number, creating run 1 if needed. Raise if resuming would silently corrupt counts."""
    checkpoint_root = Folder(spark, config.checkpoint)
    run = _get_latest_run(checkpoint_root)
    if any(target.last_run() > run for target in _open_targets(spark, config).values()):
        raise ValueError(
            f"{config.checkpoint} has no checkpoint for the results; start afresh"
        )
    if not run:
        _write_start_metadata(spark, config, run=1, position="")
        return 1
    metadata = _read_start_metadata(checkpoint_root / run_name(run))
    for setting in _IMMUTABLE_RUN_SETTINGS:
        if metadata[setting] != getattr(config, setting):
            raise ValueError(
                f"the run began with {setting}={metadata[setting]}; start afresh to change that"
            )
    for series, target in _open_targets(spark, config).items():
        checkpoint_missing = not (checkpoint_root / run_name(run)).has(
            "both" if config.single_pass else series
        )
        if (
            checkpoint_missing
            and isinstance(target, ResultFolder)
            and target.open_run(run).last_number() >= 0
        ):
            raise ValueError(
                f"{config.checkpoint} has no checkpoint for the {series}; start afresh"
            )
    return run


def _write_start_metadata(
    spark: SparkSession, config: MonitorConfig, run: int, position: str
) -> None:
    metadata = {"position": position} | {
        setting: getattr(config, setting) for setting in _IMMUTABLE_RUN_SETTINGS
    }
    (Folder(spark, config.checkpoint) / run_name(run)).write_note(
        _START_METADATA_FILE, json.dumps(metadata)
    )


def _read_start_metadata(run_dir: Folder) -> dict:
    return json.loads(run_dir.read_note(_START_METADATA_FILE))


def _build_series_writers(
    messages: DataFrame, handlers: dict[str, BatchHandler], config: MonitorConfig
) -> dict[str, DataStreamWriter]:
    writers = {}
    for series, handler in handlers.items():
        events = config.tolerance.watermark(_EVENT_SELECTORS[series](messages))
        counts = count_windows(events, _MEASURES[series], config.window_seconds)
        writers[series] = write_changes(counts, handler)
    return writers


def _build_single_pass_writer(
    messages: DataFrame, handlers: dict[str, BatchHandler], config: MonitorConfig
) -> dict[str, DataStreamWriter]:
    def process_batch(counts: DataFrame, batch_id: int) -> None:
        for series, handler in handlers.items():
            measure = F.col(_MEASURES[series])
            series_counts = counts.filter(measure > 0).select(
                "window_start", "window_end", "service", measure
            )
            if not series_counts.isEmpty():
                handler(series_counts, batch_id)

    events = config.tolerance.watermark(all_events(messages))
    return {
        "both": write_changes(
            count_requests_and_errors(events, config.window_seconds), process_batch
        )
    }
