"""Detect correlated service failures and rank the likely origins of cascading failures."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import floor_div, zero_if_null
from logtally.functions.grading import ALARM_THRESHOLD_PERCENT, WARNING_ERROR_THRESHOLD
from logtally.functions.utc import MINUTE, bucket_index
from logtally.operators.counts import traffic_aggs
from logtally.operators.events import filter_named_services, timed
from logtally.operators.graph import connected_components
from logtally.operators.skew import salted_join, lookup_join, salt_bitmask, with_salt
from logtally.session import fixed_partitions

_MINUTES_PER_BLOCK = 64
_SERVICES_PER_TILE = 256

# A failure onset is attributed to services that started failing this many minutes earlier.
_BLAME_LAG_MINUTES = (1, 2)
_ITERATIONS_PER_CHECKPOINT = 4
_TAKERS_PER_LANE = 4096


def failing_minutes(logs: DataFrame) -> DataFrame:
    """Return the epoch minutes in which a service exceeded both the error count and error rate thresholds.

    The result is materialized to scratch storage because each analysis reads it several times.
    """
    minute = bucket_index("event_time", MINUTE).alias("minute")
    minute_counts = (
        timed(filter_named_services(logs))
        .groupBy("service", minute)
        .agg(*traffic_aggs())
    )
    errors = F.col("errors")
    is_failing = (errors > WARNING_ERROR_THRESHOLD) & (
        errors * 100 > F.col("events") * ALARM_THRESHOLD_PERCENT
    )
    return materialize(
        minute_counts.filter(is_failing).select("service", "minute"), "failing-minutes"
    )


def find_co_failures(failures: DataFrame) -> DataFrame:
    """Return the service pairs that share failing minutes, with their Jaccard similarity as ``overlap``.

    A single bitwise AND compares a whole block of minutes.
    """
    masks = _build_failure_bitmasks(failures).select(
        "service", "minutes", F.inline("history")
    )
    shared_minutes = F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    last_minute = F.length(F.bin("mask"))
    sides = [
        F.struct(*(F.col(f"{c}_{suffix}").alias(c) for c in ("service", "minutes")))
        for suffix in "ab"
    ]
    first = F.least(*sides)
    second = F.greatest(*sides)
    pairs = (
        _tiled_self_join(
            masks, "block", last_minute, {"mask": F.bit_or}, shared_minutes > 0
        )
        .groupBy(first.service.alias("service_a"), second.service.alias("service_b"))
        .agg(
            F.sum(shared_minutes).alias("shared_minutes"),
            F.max(first.minutes).alias("minutes_a"),
            F.max(second.minutes).alias("minutes_b"),
        )
    )
    union_minutes = F.col("minutes_a") + F.col("minutes_b") - F.col("shared_minutes")
    return pairs.withColumn("overlap", F.col("shared_minutes") / union_minutes)


def find_failure_groups(failures: DataFrame, overlap_percent: int = 10) -> DataFrame:
    """Assign each failing service to its connected component in the failure overlap graph."""
    services, links = build_overlap_graph(failures, overlap_percent)
    members = _with_component(services.drop("history"), links)
    summary = members.groupBy("component").agg(
        F.min("service").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(summary, "component").select(
        "service", F.col("minutes").alias("failing_minutes"), "group_name", "group_size"
    )


def build_overlap_graph(
    failures: DataFrame, overlap_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return services with ``node`` IDs, and edges ``(a, b)`` that preserve the full overlap graph's connectivity.

    Each service is first compared with up to two hubs per failing minute and one with an identical history.
    This connects a large group of services that fail together at a cost linear in its size. The remaining
    pairs from ``find_candidate_pairs`` are then verified, so no edge that affects connectivity is missed.
    """
    services = materialize(
        _build_failure_bitmasks(failures).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "histories",
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        a, b = (
            _suffix_columns(services.select("node", "history", "minutes"), suffix)
            for suffix in "ab"
        )
        masks = (F.map_from_entries(f"history_{suffix}") for suffix in "ab")
        shared_by_block = F.map_zip_with(
            *masks,
            lambda _, mask_a, mask_b: zero_if_null(
                F.bit_count(mask_a.bitwiseAND(mask_b))
            ),
        )
        shared_minutes = F.aggregate(
            F.map_values(shared_by_block), F.lit(0), lambda acc, n: acc + n
        )
        joined = (
            pairs.toDF("node_a", "node_b")
            .distinct()
            .join(a, "node_a")
            .join(b, "node_b")
        )
        return (
            joined.filter(_meets_overlap_threshold(shared_minutes, overlap_percent))
            .select("node_a", "node_b")
            .toDF("a", "b")
        )

    minute_buckets = failures.join(services, "service").select(
        "node", "minutes", F.col("minute").alias("meeting")
    )
    buckets = minute_buckets.union(
        services.select("node", "minutes", F.xxhash64("history"))
    )
    # A random hub likely belongs to the largest group; the hub with the fewest failing minutes maximizes overlap per shared minute.
    node_hash = F.xxhash64("node")
    hub_nodes = F.array(
        F.min_by("node", node_hash), F.min_by("node", F.struct("minutes", node_hash))
    )
    hubs = buckets.groupBy("meeting").agg(
        F.explode(F.array_distinct(hub_nodes)).alias("hub")
    )
    hub_pairs = (
        buckets.join(hubs, "meeting")
        .filter(F.col("node") != F.col("hub"))
        .select("node", "hub")
    )
    hub_links = materialize(verify_pairs(hub_pairs), "hub-links")

    timeline = failures.join(
        _with_large_component(services, hub_links).drop("history"), "service"
    )
    return services, hub_links.union(
        verify_pairs(find_candidate_pairs(timeline, overlap_percent))
    )


def find_candidate_pairs(timeline: DataFrame, overlap_percent: int) -> DataFrame:
    """Return a superset of the ``node`` pairs that meet the threshold and share no large component (``camp``).

    ``timeline`` has one row per service and failing minute. With minutes ordered by frequency, the position of
    a pair's rarest shared minute bounds its intersection size, so a widespread outage only yields pairs that
    could still reach the threshold. This is the positional filter of Xiao, Wang, Lin and Yu (WWW 2008).
    """
    salted = with_salt(timeline, "node")
    minute_counts = salted.groupBy("minute").agg(
        F.count("*").alias("failing"), salt_bitmask()
    )
    position = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("failing"), "minute")
    )
    ranked = (
        salted_join(salted, minute_counts, ["minute"])
        .withColumn("reach", position)
        .drop("failing")
    )
    candidates = ranked.filter(
        F.col("reach").cast("long") * 100 >= F.col("minutes") * overlap_percent
    )

    bucket_key = F.struct(
        "camp",
        *(F.floor(4 * F.log2(column)).alias(column) for column in ("minutes", "reach")),
    )
    is_cross_component = F.coalesce(F.col("camp_a") != F.col("camp_b"), F.lit(True))
    is_candidate = is_cross_component & _meets_overlap_threshold(
        F.least("reach_a", "reach_b"), overlap_percent
    )
    pairs = _tiled_self_join(
        candidates,
        "minute",
        bucket_key,
        {"camp": F.max, "minutes": F.min, "reach": F.max},
        is_candidate,
    )
    return pairs.select(
        F.least("node_a", "node_b").alias("a"),
        F.greatest("node_a", "node_b").alias("b"),
    )


def rank_failure_origins(
    failures: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score failure origins with PageRank, linking each service to others that started failing just before it.

    The explicit graph would need an edge for every pair of onsets in nearby minutes, so it is never
    built. Scores propagate through intermediate relay nodes instead, which takes only a few rows per
    onset. See ``_build_transition_weights``.
    """
    service_window = Window.partitionBy("service").orderBy("minute")
    flagged = failures.withColumn(
        "goes_on", F.lag("minute").over(service_window) == F.col("minute") - 1
    )
    onsets = flagged.filter(~F.col("goes_on").eqNullSafe(True)).drop("goes_on")
    services = onsets.groupBy("service").agg(F.count("*").alias("onsets"))
    num_services = max(failures.select("service").distinct().count(), 1)

    transitions = materialize(
        _build_transition_weights(onsets, damping, num_services), "blame-routes"
    )
    out_edges = transitions.filter(F.col("gives") != 0).select(
        "service", "relay", "lanes", F.col("gives").alias("part")
    )
    salt = F.pmod(F.xxhash64("service"), F.col("lanes")).alias("lane")
    in_edges = transitions.filter(F.col("takes") != 0).select(
        "service", "relay", salt, F.col("takes").alias("part")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    weighted_score = F.sum(F.col("score") * F.col("part")).alias("score")
    scores = services.select("service", F.lit(1 / num_services).alias("score"))
    for step in range(1, steps + 1):
        relay_scores = (
            out_edges.join(scores, "service")
            .groupBy("relay", "lanes")
            .agg(weighted_score)
        )
        scores = (
            in_edges.join(relay_scores.withColumn("lane", all_salts), ["relay", "lane"])
            .groupBy("service")
            .agg(weighted_score)
        )
        if step % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "blame-scores")
    return services.join(scores, "service")


def _build_failure_bitmasks(failures: DataFrame) -> DataFrame:
    """Return each service's count of failing ``minutes`` and its ``history``, one bitmask per non-empty 64-minute block."""
    minute = F.col("minute")
    offset = F.pmod(minute, _MINUTES_PER_BLOCK).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    block = floor_div(minute, _MINUTES_PER_BLOCK).alias("block")
    masks = failures.groupBy("service", block).agg(F.bit_or(bit).alias("mask"))
    return masks.groupBy("service").agg(
        F.sum(F.bit_count("mask")).alias("minutes"),
        F.sort_array(F.collect_list(F.struct("block", "mask"))).alias("history"),
    )


def _tiled_self_join(
    rows: DataFrame,
    place: str,
    bucket_key: Column,
    bound_aggs: Mapping[str, Callable[[str], Column]],
    condition: Column,
) -> DataFrame:
    """Self-join on the key ``place``, returning service pairs that satisfy ``condition`` with _a and _b suffixes.

    Rows with the same join key and ``bucket_key`` are split into tiles. ``bound_aggs`` must summarize each tile so
    that two tiles match whenever any of their rows do. Only matching tile pairs are joined, each once in a single task.
    """
    salted = with_salt(
        rows.withColumn("crowd", F.struct(place, bucket_key.alias("alike"))), "service"
    )
    tile_counts = salted.groupBy("crowd").agg(
        F.ceil(F.count("*") / _SERVICES_PER_TILE).alias("tiles"), salt_bitmask()
    )
    tile = F.struct(
        "crowd.*", F.pmod(F.xxhash64("service"), F.col("tiles")).alias("part")
    ).alias("tile")
    tiled = materialize(
        salted_join(salted, tile_counts, ["crowd"]).select(
            tile, *rows.drop(place).columns
        ),
        "tiles",
    )
    tile_bounds = tiled.groupBy("tile").agg(
        *(agg_fn(column).alias(column) for column, agg_fn in bound_aggs.items())
    )

    a, b = F.col("tile_a"), F.col("tile_b")
    tile_pairs = (
        _suffix_columns(tile_bounds, "a")
        .join(
            _suffix_columns(tile_bounds, "b"),
            (a[place] == b[place]) & (a <= b) & condition,
        )
        .select(a, b)
    )
    # The join output is much larger than its input, so prevent AQE from coalescing the small partitions.
    num_partitions = fixed_partitions(rows.sparkSession)
    left, right = (
        _suffix_columns(tiled, suffix)
        .join(tile_pairs, f"tile_{suffix}")
        .repartition(num_partitions, a, b)
        for suffix in "ab"
    )
    is_unique_pair = (a != b) | (F.col("service_a") < F.col("service_b"))
    return left.join(right.hint("merge"), ["tile_a", "tile_b"]).filter(
        condition & is_unique_pair
    )


def _suffix_columns(rows: DataFrame, name: str) -> DataFrame:
    return rows.toDF(*(f"{column}_{name}" for column in rows.columns))


def _meets_overlap_threshold(shared_minutes: Column, overlap_percent: int) -> Column:
    """Check whether the Jaccard similarity of two services' failing minutes is at least ``overlap_percent``."""
    return (
        shared_minutes.cast("long") * (100 + overlap_percent)
        >= (F.col("minutes_a") + F.col("minutes_b")) * overlap_percent
    )


def _with_large_component(services: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``camp``: the component ID if the component exceeds one tile (requiring at least that many edges), else null."""
    if links.count() < _SERVICES_PER_TILE:
        return services.withColumn("camp", F.lit(None).cast("long"))
    members = _with_component(services, links)
    large_components = (
        members.groupBy("component").count().filter(F.col("count") > _SERVICES_PER_TILE)
    )
    return lookup_join(
        members,
        large_components.select("component", F.col("component").alias("camp")),
        ["component"],
    )


def _with_component(services: DataFrame, links: DataFrame) -> DataFrame:
    labelled = services.join(connected_components(links), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_transition_weights(
    onsets: DataFrame, damping: float, num_services: int
) -> DataFrame:
    """Build the PageRank transition weights from services to relay nodes (``gives``) and back (``takes``).

    Each minute's relay receives one unit of weight from every onset shortly after it and sends the
    sum to every onset within it. A per-service relay cancels the resulting self-loops. A global relay
    distributes teleportation and dangling-node mass evenly. Relays with a high fan-out are split
    into several salt buckets (``lanes``) to avoid hot keys.
    """
    contribution_specs = [(0, 0, 1), *((lag, 1, 0) for lag in _BLAME_LAG_MINUTES)]
    contributions = [
        F.struct(
            (F.col("minute") - lag).alias("minute"),
            F.lit(is_source).alias("blames"),
            F.lit(is_target).alias("began"),
        )
        for lag, is_source, is_target in contribution_specs
    ]
    minute_counts = (
        onsets.select("service", F.inline(F.array(*contributions)))
        .groupBy("service", "minute")
        .agg(F.sum("blames").alias("blames"), F.sum("began").alias("began"))
        .join(onsets.groupBy("minute").agg(F.count("*").alias("all_began")), "minute")
    )
    source_count = F.col("blames")
    target_count = F.col("began")
    out_degrees = minute_counts.groupBy("service").agg(
        F.sum(source_count * target_count).alias("own_pairs"),
        F.sum(source_count * (F.col("all_began") - target_count)).alias("pairs"),
    )
    edge_weight = zero_if_null(F.try_divide(F.lit(damping), "pairs"))

    def build_edges(
        rows: DataFrame,
        relay: Column,
        fan_out: Column,
        out_weight: Column,
        in_weight: Column,
    ) -> DataFrame:
        num_salts = F.ceil(fan_out / _TAKERS_PER_LANE).alias("lanes")
        return rows.select(
            "service",
            relay.alias("relay"),
            num_salts,
            out_weight.alias("gives"),
            in_weight.alias("takes"),
        )

    teleport_weight = F.when(F.col("pairs") > 0, 1 - damping).otherwise(1.0)
    minute_relay = F.format_string("minute %d", "minute")
    self_relay = F.format_string("own %s", "service")
    return (
        build_edges(
            minute_counts.join(out_degrees, "service"),
            minute_relay,
            F.col("all_began"),
            source_count * edge_weight,
            target_count,
        )
        .union(
            build_edges(
                out_degrees,
                self_relay,
                F.lit(1),
                -F.col("own_pairs") * edge_weight,
                F.lit(1),
            )
        )
        .union(
            build_edges(
                out_degrees,
                F.lit("everyone"),
                F.lit(num_services),
                teleport_weight,
                F.lit(1 / num_services),
            )
        )
    )
