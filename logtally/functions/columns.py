"""General-purpose helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into each filter it pushes down, so a parse followed by
    two predicates runs three times. Predicates on a generator's output cannot be pushed below it,
    while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expression))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division by a positive divisor."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def to_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow."""
    return as_column(count).cast("decimal(18,0)")


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def sum_if(condition: Column, col: ColumnOrName) -> Column:
    """Sum ``col`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(col))))
