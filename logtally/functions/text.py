"""String expressions for log messages and names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.columns import ColumnOrName, as_column


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. Whitespace does not count as empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def first_line(message: ColumnOrName) -> Column:
    """Extract the first line of a message, dropping any stack trace."""
    return F.substring_index(message, "\n", 1)


def mask_numbers(text: ColumnOrName) -> Column:
    """Replace each run of ASCII digits with ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def message_pattern(message: ColumnOrName) -> Column:
    """Return the first line with numbers masked, so recurrences of an event share the same pattern."""
    return mask_numbers(first_line(message))


def contains_any(text: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring ASCII case."""
    if not phrases:
        return F.lit(False)
    return as_column(text).rlike(
        "(?i)" + "|".join(re.escape(phrase) for phrase in phrases)
    )


def matches_wildcard(name: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire name matches a pattern, where ``*`` matches zero or more characters."""
    literal_parts = (re.sub(r"[%_\\]", r"\\\g<0>", part) for part in pattern.split("*"))
    return as_column(name).like("%".join(literal_parts))


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Extract the raw text after the first ``T``, up to the next ``T`` or the end. Empty if there is no ``T``."""
    return F.coalesce(F.get(F.split(timestamp, "T"), 1), F.lit(""))


def format_latency(latency: ColumnOrName) -> Column:
    """Format a latency with an ``ms`` suffix. A null latency yields just ``ms``."""
    return F.concat_ws("", as_column(latency).cast("string"), F.lit("ms"))
