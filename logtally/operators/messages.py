"""Log message analysis: error patterns, repeated messages, cardinality and template clustering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.grading import is_error
from logtally.functions.text import first_line, message_pattern
from logtally.functions.utc import Instant, at
from logtally.operators.counts import group_by_date
from logtally.operators.events import timed
from logtally.operators.graph import connected_components
from logtally.operators.ordered import in_slices, sessionize, top_n_with_total
from logtally.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    salt_bitmask,
    with_salt,
)
from logtally.schema import LOG_ORDER

# 2^14 registers give a standard error of 0.8 percent and use at most 16 KB.
_DISTINCT_SKETCH_BITS = 14
_FREQUENT_SKETCH_ITEMS = 10_000
_FREQUENT_SKETCH_MERGE_GROUPS = 256


def drop_null_messages(logs: DataFrame) -> DataFrame:
    """Drop logs with a null message. Empty messages are kept."""
    return logs.filter(F.col("message").isNotNull())


def get_top_error_patterns(logs: DataFrame, size: int = 3) -> DataFrame:
    """Return each service's most frequent error patterns and their share of its errors."""
    aggs = {"errors": F.count("*"), "example_log_id": F.min("log_id")}
    top_patterns = top_n_with_total(
        _extract_error_patterns(logs), "service", "pattern", aggs, size
    )
    share = (F.col("errors") / F.col("total")).alias("share")
    return top_patterns.select(
        "service", "place", "pattern", "errors", share, "example_log_id"
    )


def find_new_error_patterns(logs: DataFrame, since: Instant) -> DataFrame:
    """Return the error patterns that a service first logged at or after ``since``."""
    patterns = (
        _extract_error_patterns(logs)
        .groupBy("service", "pattern")
        .agg(F.min("received_at").alias("first_seen"), F.count("*").alias("errors"))
    )
    salted = materialize(with_salt(patterns, "service"), "patterns")
    is_new = F.col("first_seen") >= at(since)
    by_pattern = salted.groupBy("pattern").agg(
        F.bool_and(is_new).alias("new_everywhere"), salt_bitmask(is_new)
    )
    return salted_join(salted.filter(is_new), by_pattern, ["pattern"]).select(
        *patterns.columns, "new_everywhere"
    )


def collapse_repeats(logs: DataFrame) -> DataFrame:
    """Collapse a service's consecutive events with the same level and message into one row per run.

    Runs are detected within equal-sized range partitions (slices), so a high-volume service is
    spread over many tasks. Only a service's first and last run in each slice can cross a slice
    boundary, so only those are merged in a second pass.
    """
    events = logs.select("service", "level", "message", *LOG_ORDER)
    single_event_runs = in_slices(events, ["service"], LOG_ORDER).withColumns(
        {
            "first_log_id": F.col("log_id"),
            "first_at": F.col("received_at"),
            "last_at": F.col("received_at"),
            "repeats": F.lit(1),
        }
    )
    slice_runs = materialize(_merge_runs(single_event_runs, "slice", "service"), "runs")
    boundary_runs = _merge_runs(
        slice_runs.filter(F.col("at_start") | F.col("at_end")), "service", stitch=True
    )
    runs = (
        slice_runs.filter(~F.col("at_start") & ~F.col("at_end"))
        .drop("slice")
        .unionByName(boundary_runs)
    )
    return runs.select(
        "first_log_id", "service", "level", "message", "first_at", "last_at", "repeats"
    )


def estimate_distinct_messages(logs: DataFrame) -> DataFrame:
    """Estimate each service's distinct message count per day and overall (null ``event_date``).

    The overall estimate comes from the union of the daily HyperLogLog sketches.
    """
    sketch = F.hll_sketch_agg("fingerprint", _DISTINCT_SKETCH_BITS)
    events = timed(drop_null_messages(logs)).withColumn(
        "fingerprint", F.xxhash64("message")
    )
    daily_sketches = group_by_date(events).agg(
        F.count("*").alias("events"), sketch.alias("sketch")
    )
    period_sketches = daily_sketches.withColumn(
        "event_date", F.explode(F.array("event_date", F.lit(None)))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return period_sketches.groupBy("service", "event_date").agg(
        F.sum("events").alias("events"),
        F.least(estimate, F.sum("events")).alias("distinct_messages"),
    )


def find_frequent_messages(logs: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find heavy hitters: messages that each account for at least ``min_share`` of all messages.

    A frequent-items sketch of message hashes, merged in two stages, yields a few hundred candidates.
    A second scan computes exact counts for those only, so other messages are never shuffled.
    """
    if min_share * _FREQUENT_SKETCH_ITEMS < 10:
        raise ValueError(f"a share of {min_share} is too close to the sketch's error")
    hashed = drop_null_messages(logs).select(
        "message", F.xxhash64("message").alias("fingerprint")
    )
    max_items = F.lit(_FREQUENT_SKETCH_ITEMS)
    sketches = (
        hashed.withColumn(
            "merger", F.pmod(F.spark_partition_id(), _FREQUENT_SKETCH_MERGE_GROUPS)
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("events"),
            F.call_function(
                "approx_top_k_accumulate", F.col("fingerprint"), max_items
            ).alias("sketch"),
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / min_share))
    )
    # Group by a constant: a global aggregate needs a sketch from every partition, and empty ones cannot produce one.
    summary = sketches.groupBy(F.lit(True)).agg(F.sum("events"), top_k).first()
    _, total, candidates = summary or (True, 0, [])
    candidate_messages = hashed.filter(
        F.col("fingerprint").isin([candidate.item for candidate in candidates])
    )
    return (
        candidate_messages.groupBy("message")
        .agg(F.count("*").alias("events"))
        .withColumn("total", F.lit(total).cast("long"))
        .filter(F.col("events") >= F.col("total") * min_share)
    )


def explode_word_contexts(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per word, with its ``position`` and a hash of the other words.

    Lines share a context hash (``context_a``, ``context_b``) if they differ only at that position.
    The hash is the XOR of the 128-bit hashes of all other (position, word) pairs, so the cost per
    line is linear rather than quadratic in its word count.
    """

    def hash_word(seed: str, position: Column, word: Column) -> Column:
        return F.xxhash64(F.lit(seed), position, word)

    def hash_line(seed: str) -> Column:
        hashes = F.transform(
            "words", lambda word, position: hash_word(seed, position, word)
        )
        return F.aggregate(
            hashes, F.lit(0).cast("long"), lambda acc, h: acc.bitwiseXOR(h)
        )

    context_cols = ("context_a", "context_b")
    words = lines.withColumns({c: hash_line(c) for c in context_cols}).select(
        *keep_cols, *context_cols, F.posexplode("words").alias("position", "word")
    )
    word_cols = (F.col("position"), F.col("word"))
    return words.withColumns(
        {c: F.col(c).bitwiseXOR(hash_word(c, *word_cols)) for c in context_cols}
    )


def find_message_families(logs: DataFrame, min_words: int = 5) -> DataFrame:
    """Cluster first lines connected by one-word differences and derive a template for each cluster.

    Lines that share a context are linked to a single hub rather than pairwise. A cluster's lines
    differ only at the word positions of its edges, which become ``*`` wildcards in the template.
    """
    counts = (
        drop_null_messages(logs)
        .groupBy(first_line("message").alias("line"))
        .agg(F.count("*").alias("events"))
    )
    lines = materialize(
        counts.withColumn("node", F.monotonically_increasing_id()), "lines"
    )

    context_cols = ("context_a", "context_b")
    tokenized = lines.withColumn("words", F.split("line", " ")).filter(
        F.size("words") >= min_words
    )
    contexts = with_salt(explode_word_contexts(tokenized, "node"), "node")
    hubs = contexts.groupBy(*context_cols).agg(
        F.min("node").alias("hub"), F.count("*").alias("lines"), salt_bitmask()
    )
    edges = materialize(
        broadcast_or_salted_join(
            contexts, hubs.filter(F.col("lines") > 1), context_cols
        )
        .filter(F.col("node") != F.col("hub"))
        .select("node", "hub", "position"),
        "line-links",
    )
    components = connected_components(edges.select("node", "hub").toDF("a", "b"))

    wildcard_positions = edges.select(F.col("hub").alias("node"), "position").distinct()
    members = lines.unionByName(wildcard_positions, allowMissingColumns=True).join(
        components, "node", "left"
    )
    clusters = members.groupBy(F.coalesce("component", "node")).agg(
        F.min("line").alias("first_line"),
        F.collect_set("position").alias("stars"),
        F.count("line").alias("variants"),
        F.sum("events").alias("events"),
    )
    template = F.transform(
        F.split("first_line", " "),
        lambda word, position: F.when(
            F.array_contains("stars", position), "*"
        ).otherwise(word),
    )
    return clusters.select(
        "first_line",
        F.array_join(template, " ").alias("template"),
        "variants",
        "events",
    )


def _extract_error_patterns(logs: DataFrame) -> DataFrame:
    return (
        drop_null_messages(logs)
        .filter(is_error())
        .withColumn("pattern", message_pattern("message"))
    )


def _merge_runs(runs: DataFrame, *keys: str, stitch: bool = False) -> DataFrame:
    """Merge each key's consecutive runs with equal level and message (only across slices if ``stitch``)."""
    window = Window.partitionBy(*keys).orderBy("first_at", "first_log_id")
    previous_slice = F.lag("slice").over(window)
    is_continuation = (
        previous_slice != F.col("slice") if stitch else previous_slice.isNotNull()
    )
    for field in ("level", "message"):
        is_continuation &= F.lag(field).over(window).eqNullSafe(F.col(field))
    flagged = runs.withColumns(
        {
            "at_start": previous_slice.isNull(),
            "at_end": F.lead("slice").over(window).isNull(),
        }
    )
    return (
        sessionize(flagged, window, is_continuation)
        .groupBy(*keys, "stretch", "level", "message")
        .agg(
            F.max(F.when(F.col("opens_stretch"), F.col("first_log_id"))).alias(
                "first_log_id"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("repeats").alias("repeats"),
            F.bool_or("at_start").alias("at_start"),
            F.bool_or("at_end").alias("at_end"),
        )
        .drop("stretch")
    )
