"""Ranking, running aggregates and other ordered operations on groups too large for a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import ColumnOrName, floor_div, zero_if_null
from logtally.session import fixed_partitions

_NUMBERS_PER_BLOCK = 1 << 20


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_n(rows: DataFrame, order: Sequence[ColumnOrName], size: int) -> DataFrame:
    """Return the top ``size`` rows, ranked in ``place``. Each task emits only its local top rows."""
    top_rows = rows.orderBy(*order).limit(size)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group, ranked in ``place``.

    Spark applies the limit in every task before the shuffle, which bounds the rows sent for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= size)


def top_n_with_total(
    rows: DataFrame, key: str, item_col: str, aggs: dict[str, Column], size: int
) -> DataFrame:
    """Return each key's top ``size`` non-null items by the first aggregate, breaking ties by item.

    Adds the rank as ``place`` and the first aggregate over all of the key's rows as ``total``. The
    total is computed with grouping sets and ranked ahead of the items, so one pass produces both
    and no task ever holds all of a key's items.
    """
    rank_metric = next(iter(aggs))
    is_total = F.col("is_total")
    grouped = rows.groupingSets([[key, item_col], [key]], key, item_col).agg(
        (F.grouping(item_col) == 1).alias("is_total"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    candidates = grouped.filter(is_total | F.col(item_col).isNotNull())
    top_rows = top_n_per_group(
        candidates, [key], [is_total.desc(), F.desc(rank_metric), item_col], size + 1
    )
    total = F.max(F.when(is_total, F.col(rank_metric))).over(Window.partitionBy(key))
    ranked = top_rows.withColumns({"total": total, "place": F.col("place") - 1})
    return ranked.filter(~is_total).drop("is_total")


def in_slices(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by ``keys`` and ``order``, adding the partition ID as ``slice``.

    A hot key spans multiple slices. Range boundaries are sampled, so any result derived from them
    must be materialized before it is reused.
    """
    return _repartition_by_slice(_assign_range_slices(rows, [*keys, *order]))


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before``: a column's running sum or maximum per key, excluding the current row.

    Each slice is scanned independently, then combined with the carry-over from the key's earlier slices.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    sliced = materialize(_assign_range_slices(rows, [*keys, *order]), "slices")

    slice_window = _preceding_frame(Window.partitionBy(*keys).orderBy("slice"))
    slice_aggs = sliced.groupBy("slice", *keys).agg(
        *(f(c).alias(c) for c, f in agg_funcs.items())
    )
    carry_over = slice_aggs.select(
        *(F.col(c).alias(f"carried_{c}") for c in ("slice", *keys)),
        *(f(c).over(slice_window).alias(f"carried_{c}") for c, f in agg_funcs.items()),
        F.count("*").over(slice_window).alias("earlier_slices"),
    ).filter(F.col("earlier_slices") > 0)
    # Only a slice's first key can start in an earlier slice, so the broadcast has at most one row per slice.
    join_condition = reduce(
        and_, (F.col(c).eqNullSafe(F.col(f"carried_{c}")) for c in ("slice", *keys))
    )
    joined = _repartition_by_slice(sliced).join(
        F.broadcast(carry_over), join_condition, "left"
    )

    row_window = _preceding_frame(Window.partitionBy("slice", *keys).orderBy(*order))
    running_aggs = {
        c: zero_if_null(F.sum(c).over(row_window)) + zero_if_null(f"carried_{c}")
        for c in sums
    }
    running_aggs |= {
        c: F.greatest(F.max(c).over(row_window), f"carried_{c}") for c in maxima
    }
    return joined.select(
        *rows.columns, *(v.alias(f"{c}_before") for c, v in running_aggs.items())
    )


def sessionize(
    rows: DataFrame, window: WindowSpec, is_continuation: Column
) -> DataFrame:
    """Add a session number (``stretch``) and a start flag (``opens_stretch``), set unless ``is_continuation``."""
    flagged = rows.withColumn("opens_stretch", ~is_continuation.eqNullSafe(True))
    return flagged.withColumn(
        "stretch", F.count_if("opens_stretch").over(cumulative_frame(window))
    )


def find_sequence_gaps(
    rows: DataFrame, key: str, number: str, detail_col: str
) -> DataFrame:
    """Find gaps in each key's integer sequence, as the bounding entries ``lower`` and ``higher``.

    Both are structs of ``number`` and ``detail_col``. Adjacent entries are compared within blocks
    of about a million sequence numbers, and then across block boundaries.
    """
    deduplicated = rows.groupBy(key, number).agg(F.min(detail_col).alias(detail_col))
    blocks = deduplicated.withColumn(
        "block", floor_div(F.col(number), _NUMBERS_PER_BLOCK)
    )
    entry = F.struct(number, detail_col)
    block_window = Window.partitionBy(key, "block").orderBy(number)
    in_block_pairs = blocks.select(
        key, F.lag(entry).over(block_window).alias("lower"), entry.alias("higher")
    )

    block_bounds = blocks.groupBy(key, "block").agg(
        F.struct(
            F.min(number).alias(number), F.min_by(detail_col, number).alias(detail_col)
        ).alias("first"),
        F.struct(
            F.max(number).alias(number), F.max_by(detail_col, number).alias(detail_col)
        ).alias("last"),
    )
    previous_block_end = F.lag("last").over(Window.partitionBy(key).orderBy("block"))
    boundary_pairs = block_bounds.select(
        key, previous_block_end.alias("lower"), F.col("first").alias("higher")
    )
    return in_block_pairs.unionByName(boundary_pairs).filter(
        F.col("higher")[number] - 1 > F.col("lower")[number]
    )


def _assign_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    partitioned = rows.repartitionByRange(fixed_partitions(rows.sparkSession), *order)
    return partitioned.withColumn("slice", F.spark_partition_id())


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition. A window's hash partitioning would colocate several."""
    return sliced.repartitionById(fixed_partitions(sliced.sparkSession), "slice")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
