"""The command line. A topic is kafka://host:port/name or a folder; a target es://host:port/name or one."""

import argparse
import os
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.folders import Folder
from logtally.jobs import ingest, upkeep
from logtally.jobs.emit import EventEmitter, publish_stream
from logtally.jobs.inventory import report_indices
from logtally.operators import catalog, synthesis
from logtally.operators.dashboard import View, build_error_chart
from logtally.operators.documents import ERROR_INDEX_PATTERN, REQUEST_INDEX_PATTERN
from logtally.operators.events import encode
from logtally.operators.ordered import top_n
from logtally.operators.stats import PREVIEW_SIZE, preview_messages
from logtally.plans.index import all_queries
from logtally.plans.outputs import OUTPUT_DIR_SETTING
from logtally.schema import SCHEMAS, TRIGGER_SECONDS, WINDOW_SECONDS
from logtally.session import build_session
from logtally.sources.lake import Lake
from logtally.sources.results import read_results
from logtally.sources.stores import open_store
from logtally.sources.topics import open_topic
from logtally.streaming import accounting, alerts, archive, boards, series
from logtally.streaming.monitor import MonitorConfig, run_monitor, start_new_run
from logtally.streaming.running import await_queries
from logtally.streaming.windows import Tolerance

STREAM_JOBS = {
    "archive": archive.LakeArchive,
    "late-rows": archive.LateRows,
    "loss-report": accounting.AccountedCounts,
    "stats": boards.LiveStats,
    "feed": boards.RecentFeed,
    "liveness": boards.ServiceLiveness,
    "closed-windows": series.ClosedWindows,
    "count-versions": series.CountVersions,
    "deduplicated-counts": series.DeduplicatedCounts,
    "error-rate": series.SlidingErrorRate,
    "latency": series.HourlyLatency,
    "alerts": alerts.ThresholdAlerts,
    "bursts": alerts.ErrorBursts,
    "escalations": alerts.WarningEscalations,
}

# The environment variables that locate the topic and the indices, with their defaults.
DEPLOYMENT_DEFAULTS = {
    "KAFKA_BROKER": "kafka:9092",
    "KAFKA_TOPIC": "service-logs",
    "ES_HOST": "elasticsearch",
    "ES_PORT": "9200",
    "ES_ERROR_INDEX": "error-counts",
    "ES_REQUEST_INDEX": "request-counts",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print or save the rows that it returns."""
    args = build_parser(os.environ).parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    result = args.run(spark or build_session(f"logtally {args.command}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def build_parser(environment: Mapping[str, str]) -> argparse.ArgumentParser:
    """The parser, whose default locations come from the environment."""
    deployment = {**DEPLOYMENT_DEFAULTS, **environment}
    default_topic = "kafka://{KAFKA_BROKER}/{KAFKA_TOPIC}".format_map(deployment)
    search = "es://{ES_HOST}:{ES_PORT}/".format_map(deployment)

    shown, topic, paced, drawn = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    shown.add_argument(
        "--output", help="save all rows to this new Parquet folder instead of printing"
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to print")
    topic.add_argument("--topic", default=default_topic, help="default: %(default)s")
    paced.add_argument(
        "--trigger", type=int, default=TRIGGER_SECONDS, help="seconds between batches"
    )
    paced.add_argument(
        "--once", action="store_true", help="work off the backlog and end"
    )
    paced.add_argument(
        "--max-per-batch", type=int, help="messages, or files of a folder, per batch"
    )
    paced.add_argument(
        "--lateness", type=int, help="seconds for which a window stays open"
    )
    paced.add_argument(
        "--earliness", type=int, help="ignore events dated over this many seconds ahead"
    )
    drawn.add_argument(
        "--catalog", help="Parquet table of scenarios; default: the demo catalog"
    )
    drawn.add_argument("--seed", type=int, default=0)

    parser = argparse.ArgumentParser(prog="logtally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name the ready-to-run queries.")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        own = commands.add_parser(
            name, parents=list(parents), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        return own

    query = command(_query, shown)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--keep", help="keep the tables that the job writes in this folder"
    )

    monitor = command(_monitor, topic, paced)
    monitor.add_argument(
        "--checkpoint", required=True, help="a durable folder that all executors share"
    )
    monitor.add_argument("--errors", default=search + deployment["ES_ERROR_INDEX"])
    monitor.add_argument("--requests", default=search + deployment["ES_REQUEST_INDEX"])
    monitor.add_argument(
        "--window", type=int, default=WINDOW_SECONDS, help="in seconds"
    )
    monitor.add_argument(
        "--single-pass", action="store_true", help="feed both series from one query"
    )
    monitor.add_argument(
        "--fresh", action="store_true", help="clear the results and skip the backlog"
    )

    stream = command(_stream, topic, paced, shown)
    show = command(_show, shown)
    for own in (stream, show):
        own.add_argument("job", choices=STREAM_JOBS)
        own.add_argument(
            "folder", help="where the job keeps its checkpoint and results"
        )

    command(_snapshot, shown).add_argument("folder", help="the folder of a stats job")

    indices = command(_indices, shown)
    indices.add_argument(
        "--store", default=search, help="a server or a folder; default: %(default)s"
    )
    indices.add_argument(
        "--errors", default=ERROR_INDEX_PATTERN, help="default: %(default)s"
    )
    indices.add_argument(
        "--requests", default=REQUEST_INDEX_PATTERN, help="default: %(default)s"
    )
    indices.add_argument("--start")
    indices.add_argument("--end")

    chart = command(_chart, shown)
    chart.add_argument(
        "results", help="error targets; the last part may hold wildcards"
    )
    chart.add_argument("--start", required=True)
    chart.add_argument("--end", required=True)
    chart.add_argument(
        "--interval", type=int, help="in seconds; default: one that suits the range"
    )
    chart.add_argument("--services", nargs="+", help="the allow-list; default: all")
    chart.add_argument("--where", help="a SQL condition on the stored windows")

    peek_results = command(_peek_results, shown)
    peek_results.add_argument("results")
    peek_results.add_argument(
        "--measure", choices=["error_count", "request_count"], default="error_count"
    )
    command(_peek_topic, topic, shown)

    sql = command(_sql, shown)
    sql.add_argument("lake")
    sql.add_argument("statement")

    compact = command(_compact)
    compact.add_argument("lake")
    compact.add_argument("table", help="the folder of the Parquet table")
    command(_repair, topic, shown).add_argument(
        "lake", help="an archive, or a folder of raw payloads as lines"
    )
    command(_reclaimable, shown).add_argument(
        "folder", help="a table, or any folder above tables"
    )
    command(_publish, topic).add_argument(
        "lines", help="a JSON-lines file, or a folder of them"
    )
    command(_validate, topic, shown).add_argument(
        "folder", help="where the two tables are written"
    )

    command(_services, drawn, shown)

    emit = command(_emit, topic, drawn, shown)
    emit.add_argument("service")
    emit.add_argument(
        "--action", help="default: any of the service's, drawn for each event"
    )
    emit.add_argument("--count", type=int)
    emit.add_argument(
        "--folder", required=True, help="where rejections and totals are recorded"
    )

    generate = command(_generate, topic, drawn)
    generate.add_argument(
        "--rate",
        type=int,
        default=synthesis.EVENTS_PER_SECOND,
        help="events per second",
    )
    extent = generate.add_mutually_exclusive_group(required=True)
    extent.add_argument("--size", type=int, help="publish this many events at once")
    extent.add_argument(
        "--checkpoint", help="publish without end, keeping the position in this folder"
    )
    generate.add_argument(
        "--start", help="with --size, the first event's time; default: now"
    )
    return parser


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-to-run query on the tables of a data folder."""
    if args.keep:
        spark.conf.set(OUTPUT_DIR_SETTING, args.keep)
    return all_queries()[args.name](spark, args.data_dir)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep error and request counts per service and window current from the topic."""
    config = MonitorConfig(
        source=args.topic,
        error_target=args.errors,
        request_target=args.requests,
        checkpoint=args.checkpoint,
        window_seconds=args.window,
        tolerance=_resolve_tolerance(Tolerance(), args),
        trigger_seconds=None if args.once else args.trigger,
        max_per_batch=args.max_per_batch,
        single_pass=args.single_pass,
    )
    if args.fresh:
        start_new_run(spark, config)
    run_monitor(spark, config)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the other streaming jobs on the topic."""
    job = STREAM_JOBS[args.job](spark, args.folder)
    if hasattr(job, "tolerance"):
        job = replace(job, tolerance=_resolve_tolerance(job.tolerance, args))
    elif (args.lateness, args.earliness) != (None, None):
        raise SystemExit(
            f"{args.job} takes every message whenever it comes, so it has no lateness or earliness"
        )
    messages = open_topic(args.topic, args.max_per_batch).read_stream(spark)
    await_queries(
        [job.start(messages, None if args.once else args.trigger)], until_all_end=True
    )
    return job.read()


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the present results of a streaming job, whether or not it is running."""
    return STREAM_JOBS[args.job](spark, args.folder).read()


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stats job's total, counts by service and level, and latest events as one record."""
    return boards.LiveStats(spark, args.folder).record()


def _indices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report what each index of the two count series holds in a time range."""
    return report_indices(
        open_store(spark, args.store), args.start, args.end, args.errors, args.requests
    )


def _chart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the graded error chart from the monitor's folders or indices."""
    view = View(args.start, args.end, args.interval, args.services, args.where)
    return build_error_chart(
        read_results(spark, args.results, "error_count", view.days), view
    )


def _peek_results(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the five newest windows in the monitor's folders or indices."""
    order = [F.desc("window_start"), F.asc_nulls_last("service"), "index_name"]
    return top_n(read_results(spark, args.results, args.measure), order, PREVIEW_SIZE)


def _peek_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the five newest messages of the topic."""
    return preview_messages(open_topic(args.topic).read_tail(spark, PREVIEW_SIZE))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Declare the table logs_db.service_logs over a lake folder, and run a statement."""
    Lake(spark, args.lake).declare_table()
    return spark.sql(args.statement)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a lake's JSON lines as a Parquet table by event date."""
    ingest.CompactedLake(spark, args.table).load(Lake(spark, args.lake))


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the topic's messages that a lake lacks, and show them."""
    return ingest.repair(Lake(spark, args.lake), open_topic(args.topic).read(spark))


def _reclaimable(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the folders that no table reads any more, with their sizes. Nothing is removed."""
    found = [
        (folder.path, folder.size())
        for folder in upkeep.reclaimable(Folder(spark, args.folder))
    ]
    return spark.createDataFrame(found, "folder string, bytes bigint")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each line of JSON-lines files as one message, unchanged."""
    open_topic(args.topic).publish(Lake(spark, args.lines).lines().toDF("payload"))


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the topic's messages into a clean table and a quarantine, and count the reasons."""
    tables = ingest.ValidatedMessages(spark, args.folder)
    tables.load(open_topic(args.topic).read(spark))
    return tables.quarantine().groupBy("reason").count()


def _services(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the catalog's services with their actions."""
    return catalog.service_listing(_load_catalog(spark, args))


def _emit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish one event of a service, or a burst of them."""
    request = (time.time_ns(), datetime.now(UTC), args.service, args.action, args.count)
    requests = spark.createDataFrame([request], SCHEMAS["emit_requests"])
    emitter = EventEmitter(spark, open_topic(args.topic), args.folder)
    events = emitter.serve(requests, _load_catalog(spark, args), args.seed)
    rejection = (
        emitter.rejected.read().filter(F.col("request_id") == request[0]).first()
    )
    if rejection:
        raise SystemExit(f"rejected: {rejection.outcome}")
    return events


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish synthetic events, weighted by level."""
    topic = open_topic(args.topic)
    scenarios = _load_catalog(spark, args)
    if args.checkpoint:
        events = synthesis.generate_stream(scenarios, args.seed, args.rate)
        await_queries(
            [publish_stream(events, topic, args.checkpoint)], until_all_end=True
        )
    else:
        start = args.start or datetime.now(UTC)
        topic.publish(
            encode(
                synthesis.generate_logs(
                    scenarios, args.size, start, args.seed, args.rate
                )
            )
        )


def _resolve_tolerance(default: Tolerance, args: argparse.Namespace) -> Tolerance:
    given = {"late_seconds": args.lateness, "early_seconds": args.earliness}
    return replace(
        default,
        **{name: seconds for name, seconds in given.items() if seconds is not None},
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.catalog:
        return spark.read.schema(SCHEMAS["scenarios"]).parquet(args.catalog)
    return catalog.build_demo_catalog(spark)
