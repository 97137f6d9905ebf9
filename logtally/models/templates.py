"""Learn message templates with variable slots, and tag each event with its template and parameters.

Messages are tokenized into words on whitespace; a block of indented lines, such as a stack trace,
counts as a single word. A word is variable if

1. it contains a digit or is an indented block;
2. many distinct words occur at its position in otherwise identical messages, or it has been seen
   in such a position and follows a bigram that precedes one; or
3. it is much rarer than the frequent words in its message, as is typical of names and free text.

Adjacent variable words merge into one slot, so a slot can span any number of words. Learning runs
on distinct shapes (messages masked by rule 1), weighted by event count. Substituting the
parameters into the template reproduces the message exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import ColumnOrName, once
from logtally.operators.messages import explode_word_contexts
from logtally.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    lookup_join,
    salt_bitmask,
    with_salt,
)

PLACEHOLDER = "<*>"

_INDENTED_BLOCK_PATTERN = r"(?:\n[ \t]++[^\n]*+)++"
_WHITESPACE_PATTERN = r"(?:(?!\n[ \t])\s)*+"
# A word with its leading whitespace. The empty last alternative captures trailing whitespace.
_TOKEN_PATTERN = rf"({_WHITESPACE_PATTERN})({_INDENTED_BLOCK_PATTERN}|\S++|(?<=\s)\z)"
# Words containing a digit. Literal placeholders also match, so templates stay unambiguous.
_VARIABLE_WORD_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9]|<\*>))\S++"
_BLOCK_MARKER = "\n\t0"


def tag_templates(
    logs: DataFrame,
    min_alternatives: int = 8,
    rarity_ratio: int = 200,
    max_rare_support: int = 3,
) -> DataFrame:
    """Add ``template_id``, ``template`` and ``parameters``; all are null if the message is null.

    Rule 2 requires ``min_alternatives`` distinct words in one position. Rule 3 applies to a word with at
    most ``max_rare_support`` occurrences if the message's most frequent word has at least
    ``rarity_ratio`` times as many.
    """
    events = with_salt(logs, "log_id").withColumn(
        "shape", once(_mask_variables("message"))
    )
    shape_counts = events.groupBy("shape").agg(
        F.count("*").alias("events"), salt_bitmask()
    )
    non_null_shapes = shape_counts.filter(F.col("shape").isNotNull())
    shapes = materialize(
        non_null_shapes.withColumn("shape_no", F.monotonically_increasing_id()),
        "shapes",
    )
    words = _explode_literal_words(shapes)
    positions = _infer_variable_positions(
        words,
        _find_variable_words(words, min_alternatives),
        rarity_ratio,
        max_rare_support,
    )
    templates = _templates(shapes.join(positions, "shape_no", "left"))

    def extract_parameter(slot: Column) -> Column:
        text = F.array_join(
            F.slice("pieces", slot.first + 1, slot.last - slot.first + 1), ""
        )
        return F.substr(text, slot.indent + 1)

    return (
        broadcast_or_salted_join(events, templates, ["shape"], "left")
        .withColumn(
            "pieces", once(F.when(F.size("slots") > 0, _extract_tokens("message", 0)))
        )
        .select(
            *logs.columns,
            F.substring(F.sha2("template", 256), 1, 32).alias("template_id"),
            "template",
            F.transform("slots", extract_parameter).alias("parameters"),
        )
    )


def _mask_variables(message: ColumnOrName) -> Column:
    """Replace indented blocks and words containing a digit or placeholder with a marker ending in 0."""
    return F.regexp_replace(
        F.regexp_replace(message, _INDENTED_BLOCK_PATTERN, _BLOCK_MARKER),
        _VARIABLE_WORD_PATTERN,
        "0",
    )


def _extract_tokens(text: ColumnOrName, group: int) -> Column:
    """Extract full tokens (group 0), their leading whitespace (1), or their words (2)."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), group)


def _is_masked(word: Column) -> Column:
    """Return whether a word in a shape is a marker inserted by ``_mask_variables``."""
    return word.endswith("0")


def _explode_literal_words(shapes: DataFrame) -> DataFrame:
    """Return one salted row per unmasked word, with its contexts and preceding bigram hash (``lead``)."""

    def is_literal(word: Column) -> Column:
        return ~_is_masked(word) & (word != "")

    tokenized = shapes.withColumn("words", _extract_tokens("shape", 2))
    with_counts = tokenized.withColumn(
        "plain_words", F.size(F.filter("words", is_literal))
    )
    words = explode_word_contexts(
        with_counts, "shape_no", "events", "plain_words", "words"
    ).filter(is_literal(F.col("word")))
    bigram_hash = F.xxhash64(
        *(F.get("words", F.col("position") - offset) for offset in (2, 1))
    )
    return with_salt(words.withColumn("lead", bigram_hash).drop("words"), "shape_no")


def _find_variable_words(words: DataFrame, min_alternatives: int) -> DataFrame:
    """Return the words that are variable under rule 2."""
    context_keys = ("context_a", "context_b")
    # Skip messages with only one or two literal words; they would collapse into an uninformative template.
    candidates = words.filter(F.col("plain_words") > 2)
    contexts = candidates.groupBy(*context_keys).agg(
        F.count("*").alias("alternatives"), salt_bitmask()
    )
    slot_words = salted_join(
        candidates,
        contexts.filter(F.col("alternatives") >= min_alternatives),
        context_keys,
    )
    slot_words = materialize(slot_words.select("lead", "word").distinct(), "slot-words")
    for join_key in slot_words.columns:
        words = lookup_join(
            words, slot_words.select(join_key).distinct(), [join_key], "inner"
        )
    return words


def _infer_variable_positions(
    words: DataFrame,
    variable_words: DataFrame,
    rarity_ratio: int,
    max_rare_support: int,
) -> DataFrame:
    """Return each shape's ``learned`` positions: those of ``variable_words`` (rule 2) and rare words (rule 3)."""
    support = words.groupBy("word").agg(
        F.sum("events").alias("support"), salt_bitmask()
    )
    is_rare = F.col("support") <= max_rare_support
    shape_stats = (
        salted_join(words, support, ["word"])
        .unionByName(variable_words, allowMissingColumns=True)
        .groupBy("shape_no")
        .agg(
            F.collect_list(F.when(F.isnull("support"), F.col("position"))).alias(
                "alternating"
            ),
            F.collect_list(F.when(is_rare, F.struct("position", "support"))).alias(
                "rare"
            ),
            F.max("support").alias("commonest"),
        )
    )
    outliers = F.filter(
        "rare", lambda word: word.support * rarity_ratio <= F.col("commonest")
    )
    return shape_stats.select(
        "shape_no", F.array_union("alternating", outliers.position).alias("learned")
    )


def _templates(shapes: DataFrame) -> DataFrame:
    """Build each shape's ``template`` and ``slots`` (first and last word index, leading whitespace length)."""

    def is_variable(position: Column) -> Column:
        return F.coalesce(F.get("variable", position), F.lit(False))

    def find_slot_boundaries(offset: int) -> Column:
        boundaries = F.transform(
            "variable", lambda flag, i: F.when(flag & ~is_variable(i + offset), i)
        )
        return F.array_compact(boundaries)

    def render_token(word: Column, position: Column) -> Column:
        text = F.when(~is_variable(position), word).when(
            ~is_variable(position - 1), PLACEHOLDER
        )
        return F.concat(F.get("spaces", position), text)

    def build_slot(first: Column, last: Column) -> Column:
        indent = F.length(F.get("spaces", first))
        return F.struct(
            first.alias("first"), last.alias("last"), indent.alias("indent")
        )

    variable_flags = F.transform(
        "words",
        lambda word, i: _is_masked(word)
        | F.array_contains("learned", i).eqNullSafe(True),
    )
    return (
        shapes.withColumns(
            {
                "spaces": _extract_tokens("shape", 1),
                "words": _extract_tokens("shape", 2),
            }
        )
        .withColumn("variable", variable_flags)
        .select(
            "shape",
            "salts",
            F.array_join(F.transform("words", render_token), "").alias("template"),
            F.zip_with(
                find_slot_boundaries(-1), find_slot_boundaries(1), build_slot
            ).alias("slots"),
        )
    )
