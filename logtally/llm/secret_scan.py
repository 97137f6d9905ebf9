"""Detect and redact credentials in text using only built-in Spark functions, without a shuffle.

Three regex patterns detect common formats. In addition, any long token-like string that is not allow-listed is
flagged if it contains a window whose entropy is comparable to that of random characters from the same alphabet.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import ColumnOrName, floor_div, let
from logtally.llm.corpus import unique_column_name, sanitize_text


class SecretPattern(NamedTuple):
    """Flags leftmost non-overlapping matches of ``regex`` that also contain a match for ``condition``."""

    kind: str
    regex: str
    condition: str = ""


class EntropyRule(NamedTuple):
    """Flags ``window`` consecutive characters from ``alphabet`` with an entropy of at least ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""^[^:=]*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Smallest alphabet first. About 97% of random windows reach their rule's threshold.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9A-Fa-f", 32, 3.3),
    EntropyRule("entropy_upper", "0-9A-Z", 20, 3.45),
    EntropyRule("entropy_lower", "0-9a-z", 24, 3.65),
    EntropyRule("entropy_base64", "0-9A-Za-z+/_-", 24, 3.95),
)

# Entropy candidates matching any of these patterns are suppressed as false positives.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[_/-])++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|0123456789|1234567890",  # sequential letters or digits
)

_CANDIDATE_PATTERN = "[0-9A-Za-z+/_-]{%d,}={0,2}"
_SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string>>"
_WINDOWS_PER_SEGMENT = 256
_SCAN_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by regex and entropy. The allow-list suppresses only entropy findings, not pattern matches."""

    patterns: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allow_list: Sequence[str] = ALLOW_LIST

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Return an array of (``kind``, ``start``, ``end``) structs with zero-based, end-exclusive code point offsets.

        A span covers a full pattern match or entropy candidate. Spans of different kinds may overlap. They
        are sorted by start offset, then by pattern order, with entropy findings last.
        """

        def find_spans(clean_text: Column) -> Column:
            detectors = [
                (pattern.regex, _make_match_classifier(pattern))
                for pattern in self.patterns
            ]
            if self.classes:
                detectors.append(
                    (
                        _CANDIDATE_PATTERN % min(r.window for r in self.classes),
                        self._judge_entropy,
                    )
                )
            findings = F.concat(
                *(
                    _find_match_spans(clean_text, *args, rank)
                    for rank, args in enumerate(detectors)
                )
            )
            return F.transform(
                F.sort_array(findings),
                lambda span: F.struct(
                    *(span[f].alias(f) for f in ("kind", "start", "end"))
                ),
            )

        return let(sanitize_text(text), find_spans)

    def _judge_entropy(self, candidate: Column) -> Column:
        def meets_threshold(rule: EntropyRule) -> Column:
            # Scan long runs in overlapping segments to bound memory and short-circuit on the first finding.
            char_class = f"[{rule.alphabet}]"
            max_length = _WINDOWS_PER_SEGMENT + rule.window - 1
            segment_regex = f"(?=({char_class}{{{rule.window},{max_length}}})){char_class}{{1,{_WINDOWS_PER_SEGMENT}}}"
            segments = F.array_distinct(
                F.regexp_extract_all(candidate, F.lit(segment_regex), 1)
            )
            return F.exists(
                segments,
                lambda segment: max_window_entropy(segment, rule.window)
                >= rule.min_bits,
            )

        is_allowed = candidate.rlike(
            "|".join(f"(?:{regex})" for regex in self.allow_list) or "(?!)"
        )
        return F.when(
            ~is_allowed,
            F.coalesce(
                *(F.when(meets_threshold(rule), rule.kind) for rule in self.classes)
            ),
        )


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Scan the full text of each row and return ``doc_id`` and ``spans``. Null or empty text has no spans.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", scanner.spans().alias("spans"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``, preserving all rows.

    Null text and text without secrets are unchanged. ``n_chars``, if present, is recomputed for redacted rows.
    """
    temp_col = unique_column_name(docs, "redacted")
    redacted = let(
        scanner.spans(),
        lambda spans: F.when(
            F.size(spans) > 0, _redact_spans(sanitize_text(), spans, mask)
        ),
    )
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(temp_col, redacted).withColumns(updates).drop(temp_col)


def max_window_entropy(text: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of an ASCII string.

    The entropy is log2(n) - sum(c log2 c) / n over the character counts c. Each step changes two counts, and
    therefore two terms of the sum. The counts are stored as characters of a string so that ``overlay`` can update
    one without iterating over the rest. Returns negative infinity for a string shorter than ``window``.
    """

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_max_entropy(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            # The window is pre-filled with code 0, which is evicted until the window holds only real characters.
            incoming = codes[index] + 1
            outgoing = F.coalesce(F.get(codes, index - window), F.lit(0)) + 1
            n_in, n_out = (
                F.ascii(F.substring(acc["counts"], code, F.lit(1)))
                for code in (incoming, outgoing)
            )
            counts = F.overlay(
                F.overlay(acc["counts"], F.char(n_in + 1), incoming),
                F.char(n_out - 1),
                outgoing,
            )
            delta = (
                entropy_term(n_in + 1)
                - entropy_term(n_in)
                + entropy_term(n_out - 1)
                - entropy_term(n_out)
            )
            total = acc["total"] + F.when(incoming != outgoing, delta).otherwise(0.0)
            min_total = F.least(acc["least"], F.when(index >= window - 1, total))
            return make_state(
                F.when(incoming != outgoing, counts).otherwise(acc["counts"]),
                total,
                min_total,
            )

        initial_state = make_state(
            F.lit(chr(window) + "\0" * 127),
            F.lit(window * math.log2(window)),
            F.lit(math.inf),
        )
        min_total = F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        )["least"]
        return math.log2(window) - min_total / window

    if not 2 <= window <= 127:
        raise ValueError("a window holds from 2 to 127 characters")
    return let(
        F.transform(F.split(text, ""), lambda char: F.ascii(char)), compute_max_entropy
    )


def _make_match_classifier(pattern: SecretPattern) -> Callable[[Column], Column]:
    return lambda match: F.when(match.rlike(pattern.condition), pattern.kind)


def _find_match_spans(
    text: Column, regex: str, classify: Callable[[Column], Column], rank: int
) -> Column:
    """Return the spans of regex matches for which ``classify`` returns a non-null kind.

    Gaps and matches alternate, so each match's end offset is the cumulative sum of their lengths.
    Gaps are computed only for the few texts that contain a finding.
    """

    def annotate_match(match: Column) -> Column:
        return F.struct(F.length(match).alias("size"), classify(match).alias("kind"))

    def make_span(match: Column, end: Column) -> Column:
        return F.struct(end - match["size"], F.lit(rank), end, match["kind"])

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match["size"]),
            operator.add,
        )
        spans = F.filter(
            F.zip_with(matches, ends, make_span).cast(_SPANS_SCHEMA), has_kind
        )
        return F.when(F.exists(matches, has_kind), spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    def has_kind(candidate: Column) -> Column:
        return candidate["kind"].isNotNull()

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(regex), 0), annotate_match),
        locate_matches,
    )


def _redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside the spans with ``mask``. Requires at least one span.

    Segments are sliced from UTF-32, whose fixed width allows random access by code point.
    """

    def join_segments(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one byte order mark, so prepend one to preserve any that belongs to the text.
            chunk = F.concat(
                F.lit("\ufeff".encode("utf-32-be")),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.when(start <= end, F.decode(chunk, "UTF-32"))

        starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
        return F.array_join(
            F.zip_with(
                starts, F.array_append(spans["start"], F.length(text)), slice_text
            ),
            mask,
        )

    return let(F.encode(text, "UTF-32"), join_segments)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of a non-empty array of non-negative integers.

    Each append copies the array, so the scan runs in small blocks, each seeded with the aggregate of earlier blocks.
    """

    def scan(items: Column, seed: Column) -> Column:
        return F.aggregate(
            items,
            F.array(seed),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_indices = F.sequence(
            F.lit(0), floor_div(F.size(items) - 1, _SCAN_BLOCK_SIZE).cast("int")
        )
        return F.transform(
            block_indices,
            lambda index: F.slice(
                items, index * _SCAN_BLOCK_SIZE + 1, _SCAN_BLOCK_SIZE
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 2, _SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)
