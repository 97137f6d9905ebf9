"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import ColumnOrName

BROADCAST_LIMIT_SETTING = "spark.logtally.broadcastLimitBytes"
_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_LOOKUP_REPLICATION_FACTOR = 16
_NUM_SALTS = 64


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large table or a stream with a much smaller static ``lookup`` table.

    The lookup is measured first and broadcast only if it fits the limit. Otherwise it is replicated
    a fixed number of times and each input partition joins one replica, which splits up hot keys.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    replicated = lookup.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_REPLICATION_FACTOR - 1)))
    )
    salted = rows.withColumn(
        "copy", F.pmod(F.spark_partition_id(), _LOOKUP_REPLICATION_FACTOR)
    )
    return salted.join(replicated.hint("merge"), [*keys, "copy"], how).drop("copy")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's size, serialized as JSON, is within the broadcast limit."""
    limit_bytes = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT_BYTES)
    )
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= int(limit_bytes)


def with_salt(rows: DataFrame, *id_cols: ColumnOrName) -> DataFrame:
    """Add a deterministic ``salt`` by hashing ``id_cols``. See ``salted_join``."""
    return rows.withColumn("salt", F.pmod(F.xxhash64(*id_cols), _NUM_SALTS).cast("int"))


def salt_bitmask(condition: Column | None = None) -> Column:
    """Aggregate the salts of a group's matching rows into the bitmask ``salts``, null if none match."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))
    return F.bit_or(bit if condition is None else F.when(condition, bit)).alias("salts")


def salted_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows with their per-key summary, which may be as large as the input.

    Each summary row is replicated once per salt that ``salt_bitmask`` recorded for its key, so hot
    keys are split over many tasks while rare keys are not replicated. Both sides are reshuffled,
    so adaptive query execution can split any remaining skewed partitions.
    """
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    replicated = summary.withColumn("salt", F.explode(used_salts)).drop("salts")
    return rows.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Broadcast-join a typically small summary, falling back to ``salted_join`` if it is too large.

    The summary is materialized, unless ``is_stored`` is set, and then measured. If it fits the
    broadcast limit, ``rows`` is not shuffled.
    """
    materialized = summary if is_stored else materialize(summary, "summary")
    if fits_broadcast(materialized):
        return rows.drop("salt").join(
            F.broadcast(materialized.drop("salts")), list(keys), how
        )
    return salted_join(rows, materialized, keys, how)
