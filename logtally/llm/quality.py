"""Document quality ledger: metrics are computed once, and each policy is a bitmask over the rule failures.

Persist the ledger to change policies or analyze a rule's impact without rescanning the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    sum_if,
    zero_if_null,
)
from logtally.llm.batches import apply_text_kernel


class QualityMetrics[T](NamedTuple):
    """Per-document text metrics. Words are split on ASCII whitespace and lines on line feeds."""

    n_words: T
    word_chars: T  # code points in words
    n_symbols: T  # characters among #*$%&|<>
    n_dup_lines: T  # lines that duplicate an earlier line
    n_repeat_words: T  # words in a trigram that occurs more than once
    n_lines: T  # all line metrics exclude blank lines
    line_chars: T
    dup_line_chars: T
    n_ended_lines: T  # lines ending in terminal punctuation or a closing quote
    n_letter_words: T  # words containing at least one letter
    n_upper_words: T  # words whose cased letters are all uppercase


# Failure predicate for each rule. A rule's index is its bit position in stored ledgers, so append new rules.
QUALITY_RULES = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbol_heavy": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "odd_word_length": lambda m: (m.word_chars < 3 * m.n_words)
    | (m.word_chars > 12 * m.n_words),
    "few_letter_words": lambda m: 100 * m.n_letter_words < 70 * m.n_words,
    "shouting": lambda m: 100 * m.n_upper_words > 60 * m.n_words,
    "repeated_line_text": lambda m: 100 * m.dup_line_chars > 30 * m.line_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "unfinished_lines": lambda m: 100 * m.n_ended_lines < 12 * m.n_lines,
    "too_long": lambda m: m.n_words > 100_000,
}
_RULE_BITS = {name: 1 << index for index, name in enumerate(QUALITY_RULES)}
_ALL_RULES_MASK = sum(_RULE_BITS.values())


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - QUALITY_RULES.keys():
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum(_RULE_BITS[rule] for rule in set(self.rules))

    def violations(self, failures: ColumnOrName = "failures") -> Column:
        """Return the failure bitmask restricted to this policy's rules."""
        return as_column(failures).bitwiseAND(self.mask)

    def accepts(self, failures: ColumnOrName = "failures") -> Column:
        """Return a boolean column that is true when none of the policy's rules failed."""
        return self.violations(failures) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "few_letter_words",
        "shouting",
        "repeated_line_text",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "repeated_lines", "unfinished_lines", "too_long")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the full text's ``QualityMetrics`` and a ``failures`` bitmask for each input row.

    ``evaluated`` is the bitmask of rules defined at build time. Null, empty or blank text has all-zero metrics
    and fails only ``too_short``. A value exactly at a threshold passes. No shuffle is required.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return evaluate_rules(
        docs.select("doc_id", _metrics_column().alias("measures")).select(
            "doc_id", "measures.*"
        )
    )


def evaluate_rules(metrics_df: DataFrame) -> DataFrame:
    """Compute the ``failures`` and ``evaluated`` bitmasks from the ``QualityMetrics`` columns.

    Run this on a stored ledger to backfill new rules and changed thresholds without rescanning the text.
    """
    failures = _failure_bitmask(F.struct(*QualityMetrics._fields))
    return metrics_df.withColumns(
        {"failures": failures, "evaluated": F.lit(_ALL_RULES_MASK).cast("long")}
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``reasons``, a comma-separated list of the policy's failed rules.

    The job fails if a row predates one of the policy's rules, so that no row passes a rule unevaluated.
    """
    reasons = (
        F.when(F.col("failures").bitwiseAND(_RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    )
    return _require_rule_coverage(ledger, policy.mask).withColumns(
        {
            "kept": policy.accepts(),
            "policy_version": F.lit(policy.version),
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Filter to the rows that the policy accepts in a single pass, preserving all columns."""
    return docs.filter(policy.accepts(let(_metrics_column(), _failure_bitmask)))


def ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact on each policy from a single aggregation of the ledger by failure bitmask.

    Returns one row per ``policy_version`` and ``rule``. ``enforced`` is true if the policy includes the rule,
    ``failing`` counts documents that fail the rule, and ``kept`` counts those the policy accepts.
    ``decided`` and ``decided_words`` count the documents and words whose outcome depends on this rule alone:
    those recovered by removing an enforced rule, or rejected by adding an unenforced one.
    An empty ledger yields zero counts. The job fails if the ledger predates any rule.
    """
    validated_df = _require_rule_coverage(ledger, _ALL_RULES_MASK)
    counts_df = validated_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def aggregate_impact(policy: QualityPolicy, rule: str) -> Column:
        fails_rule = F.col("failures").bitwiseAND(_RULE_BITS[rule]) != 0
        is_sole_failure = fails_rule & (
            policy.violations().bitwiseAND(~_RULE_BITS[rule]) == 0
        )
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            zero_if_null(F.sum("docs")).alias("documents"),
            sum_if(fails_rule, "docs").alias("failing"),
            sum_if(policy.accepts(), "docs").alias("kept"),
            sum_if(is_sole_failure, "docs").alias("decided"),
            sum_if(is_sole_failure, "words").alias("decided_words"),
        )

    effects = F.array(
        *(
            aggregate_impact(policy, rule)
            for policy in policies
            for rule in QUALITY_RULES
        )
    )
    return counts_df.agg(effects.alias("effects")).select(F.inline("effects"))


def _require_rule_coverage(ledger: DataFrame, mask: int) -> DataFrame:
    stale_error = F.raise_error(
        "the ledger is older than a rule that is asked for; pass it through evaluate_rules"
    )
    is_covered = F.col("evaluated").bitwiseAND(mask) == mask
    return ledger.withColumn(
        "failures", F.when(is_covered, F.col("failures")).otherwise(stale_error)
    )


def _failure_bitmask(measures: Column) -> Column:
    metrics = QualityMetrics(*(measures[name] for name in QualityMetrics._fields))
    return sum(
        predicate(metrics).cast("long") * _RULE_BITS[name]
        for name, predicate in QUALITY_RULES.items()
    )


def _metrics_column() -> Column:
    fields = ", ".join(f"{name}: long" for name in QualityMetrics._fields)
    return apply_text_kernel(_compute_metrics, "text", f"struct<{fields}>", 1 << 20)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    line_chars = lines.each(pc.utf8_length)
    line_codes = _factorize_tuples(lines.owners, lines.numbers)
    is_dup_line = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    metrics = QualityMetrics(
        n_words=words.total(),
        word_chars=words.total(words.each(pc.utf8_length)),
        n_symbols=words.total(words.each(pc.count_substring_regex, "[#*$%&|<>]")),
        n_dup_lines=lines.total(is_dup_line),
        n_repeat_words=words.total(_in_repeated_window(words)),
        n_lines=lines.total(),
        line_chars=lines.total(line_chars),
        dup_line_chars=lines.total(line_chars * is_dup_line),
        n_ended_lines=lines.total(
            lines.each(pc.match_substring_regex, r"""[.!?"'”。！？]\s*$""")
        ),
        n_letter_words=words.total(words.each(pc.match_substring_regex, r"\pL")),
        n_upper_words=words.total(words.each(pc.utf8_is_upper)),
    )
    return pa.StructArray.from_arrays(metrics, QualityMetrics._fields)


class _TextSegments:
    """Non-blank words or lines of a batch, with their row indices (``owners``) and dictionary codes (``numbers``)."""

    def __init__(self, split_texts: pa.ListArray):
        segments = split_texts.flatten()
        is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(segments), "")
        encoded = segments.filter(is_non_blank).dictionary_encode()
        self.owners = (
            pc.list_parent_indices(split_texts).filter(is_non_blank).to_numpy()
        )
        self.numbers = encoded.indices.to_numpy()
        self._strings = encoded.dictionary
        self._texts = len(split_texts)

    def each(self, func, *args) -> np.ndarray:
        """Apply an Arrow function to every segment, evaluating it once per distinct string."""
        return func(self._strings, *args).to_numpy(zero_copy_only=False)[self.numbers]

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the segment values for each text, or count its segments if ``values`` is omitted."""
        return np.bincount(self.owners, values, self._texts).astype(np.int64)


def _in_repeated_window(words: _TextSegments) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    trigram_codes = _factorize_tuples(
        words.owners[starts], *(words.numbers[starts + offset] for offset in range(3))
    )
    is_repeated = np.zeros(len(words.owners), bool)
    is_repeated[
        starts[np.bincount(trigram_codes)[trigram_codes] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _factorize_tuples(codes: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Assign each distinct tuple a zero-based integer code, in order of first occurrence."""
    for column in other_columns:
        codes = (
            pa.array(codes.astype(np.int64) << 32 | column)
            .dictionary_encode()
            .indices.to_numpy()
        )
    return codes
