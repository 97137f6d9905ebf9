"""Pack documents into training sequences using best-fit decreasing bin packing over the whole corpus.

Pieces of equal length are interchangeable, so best fit runs on the length histogram, whose size depends only
on the capacity. The resulting plan assigns the n-th piece of each length to a sequence, and Spark ranks the
pieces and joins them to the plan. The result matches packing the pieces one by one on a single machine.
"""

from collections import deque
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import floor_div, let
from logtally.llm.corpus import row_hash
from logtally.llm.tokenizing import ID_DTYPE
from logtally.operators.skew import lookup_join

# Pieces of each length are ranked across this many shards to avoid skew from common lengths.
_NUM_SHARDS = 4096


class PackingRun(NamedTuple):
    """An assignment of consecutive equal-length pieces to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split the output of ``tokenize`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents with more than ``capacity`` token ids are split. The first piece holds the remainder, and
    the others are full. Rows without token ids produce no pieces.
    """
    _require_positive(capacity)

    def split_ids(ids: Column) -> Column:
        num_tokens = floor_div(F.octet_length(ids), ID_DTYPE.itemsize)
        last_idx = floor_div(num_tokens - 1, capacity)

        def build_piece(piece_idx: Column) -> Column:
            end = num_tokens - (last_idx - piece_idx) * capacity
            start = F.greatest(end - capacity, F.lit(0))
            byte_offset, byte_length = (
                (count * ID_DTYPE.itemsize).cast("int")
                for count in (start, end - start)
            )
            return F.struct(
                piece_idx.cast("int").alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                F.substring(ids, byte_offset + 1, byte_length).alias("ids"),
            )

        return F.when(
            num_tokens > 0, F.transform(F.sequence(F.lit(0), last_idx), build_piece)
        )

    return tokens.select("doc_id", F.inline(let("ids", split_ids)))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (zero-based and contiguous) and ``offset`` to rows with a ``length`` column.

    Existing columns with those two names are replaced. Every row is assigned, including duplicates. Ties on
    length are broken by a row hash, so the result does not depend on partitioning. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``. Empty input returns no rows. The rows are materialized once
    and shuffled once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select(
        F.struct("*").alias("piece"), "length", row_hash(pieces).alias("tie")
    )
    sharded = materialize(keyed, "pieces").withColumn(
        "shard", F.pmod("tie", _NUM_SHARDS)
    )
    runs = plan_best_fit(dict(sharded.groupBy("length").count().collect()), capacity)

    shard_counts = sharded.groupBy("length", "shard").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = shard_counts.select(
        "length", "shard", preceding_count.alias("earlier")
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("tie")) - 1
    )
    ranked = sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", F.col("earlier") + rank_in_shard
    )

    columns = {
        name: pa.array([run[idx] for run in runs], pa.int64())
        for idx, name in enumerate(PackingRun._fields)
    }
    plan = sharded.sparkSession.createDataFrame(pa.table(columns))
    rank_in_run = F.col("rank") - F.col("first_rank")
    assigned = lookup_join(ranked, plan, ["length"], "inner").filter(
        (rank_in_run >= 0) & (rank_in_run < F.col("pieces"))
    )
    return assigned.select(
        "piece.*",
        (F.col("first_sequence") + floor_div(rank_in_run, F.col("per_sequence"))).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + rank_in_run % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries for attention masking. Group size is bounded by the capacity.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Plan packing from a length histogram, assigning each piece, longest first, to the fullest sequence it fits.

    A sequence remains the best fit until the length no longer fits, so sequences with equal free space are
    filled as a group. Each length splits at most two such groups, so the capacity bounds the plan size.
    """
    _require_positive(capacity)
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    open_sequences = _OpenSequences(capacity)
    runs = []
    next_sequence_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        remaining = count
        while remaining:
            free_space = open_sequences.tightest(length) or capacity
            per_sequence = min(free_space // length, remaining)
            if free_space == capacity:
                sequence_ids = range(
                    next_sequence_id, next_sequence_id + remaining // per_sequence
                )
                next_sequence_id = sequence_ids.stop
            else:
                sequence_ids = open_sequences.take(
                    free_space, remaining // per_sequence
                )
            runs.append(
                PackingRun(
                    length,
                    count - remaining,
                    len(sequence_ids) * per_sequence,
                    sequence_ids.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space - per_sequence * length, sequence_ids)
            remaining -= len(sequence_ids) * per_sequence
    return runs


class _OpenSequences:
    """Open sequences indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._with_room: dict[int, deque[range]] = {}

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space in any sequence that fits ``length``, or ``None`` if there is none."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, sequence_ids: range) -> None:
        self._with_room.setdefault(free_space, deque()).append(sequence_ids)
        self._refresh(free_space)

    def take(self, free_space: int, max_count: int) -> range:
        """Remove and return up to ``max_count`` consecutive sequences with exactly ``free_space`` remaining."""
        queue = self._with_room[free_space]
        sequence_ids = queue.popleft()
        if len(sequence_ids) > max_count:
            queue.appendleft(sequence_ids[max_count:])
        self._refresh(free_space)
        return sequence_ids[:max_count]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def _require_positive(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
