"""Deterministic pseudorandom values derived from a seed and a row's key.

Unlike ``rand``, the values are stable regardless of partitioning or task
retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.columns import ColumnOrName, as_column


def draw(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Hash the seed and key columns to 64 pseudorandom bits. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def bounded_int(random_bits: Column, upper_bound: ColumnOrName) -> Column:
    """Map random bits to an integer in ``[0, upper_bound)``."""
    return F.pmod(random_bits, as_column(upper_bound))


def between(
    random_bits: Column, lower_bound: ColumnOrName, upper_bound: ColumnOrName
) -> Column:
    """Map random bits to an integer between two bounds, inclusive."""
    low = F.least(lower_bound, upper_bound).cast("long")
    high = F.greatest(lower_bound, upper_bound)
    return (low + bounded_int(random_bits, high - low + 1)).cast("int")
