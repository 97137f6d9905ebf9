"""Detect license texts and notices using the Dice coefficient of word bigrams.

A passage is any contiguous sequence of words, so notices are also detected mid-sentence. With a bigrams in the
passage and b in the template, the coefficient is at most 2 min(a, b) / (a + b). This bound prunes the search:
a template is a candidate only if the document contains enough of its bigrams, and a passage is no longer
extended once it is too large to match the template.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logtally.llm.batches import apply_text_kernel
from logtally.llm.license_templates import LicenseTemplate, build_default_templates

MIN_DICE = 0.8

# Templates are serialized to every task, so their total size is capped.
_MAX_TEMPLATE_CHARS = 16 << 20
_WORD_PATTERN = re.compile(r"[^\W_]+")
_NON_WHITESPACE_PATTERN = re.compile(r"\S+")
# Maps equivalent spellings in license text to a canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "https": "http",
    "licence": "license",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
}
_FINDINGS_SCHEMA = "array<struct<license: string, category: string, score: double, start: long, end: long>>"


class LicenseFinding(NamedTuple):
    """A license match spanning code points ``[start, end)``, expanded to whitespace boundaries."""

    license: str
    category: str
    score: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Scan the full text of each input row and return ``doc_id`` and ``findings``, highest score first.

    Overlapping matches are resolved by highest score, then larger template, then earlier position, then
    license name. A null or empty text has no findings. No shuffle is required.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    matcher = LicenseMatcher(
        build_default_templates() if templates is None else templates, min_dice
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([matcher.find(text) for text in texts.to_pylist()], arrow_type)

    return docs.select(
        "doc_id",
        apply_text_kernel(scan_batch, "text", _FINDINGS_SCHEMA).alias("findings"),
    )


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """Count ``documents`` per ``license`` and ``category``. Documents with no findings are counted under nulls."""
    detected = F.transform(
        "findings", lambda finding: finding.dropFields("score", "start", "end")
    )
    licenses = scanned.select(F.inline_outer(F.array_distinct(detected)))
    return licenses.groupBy("license", "category").agg(F.count("*").alias("documents"))


class _Match(NamedTuple):
    """A match between words ``first`` through ``last`` (inclusive) and a template of ``size`` bigrams."""

    template: LicenseTemplate
    size: int
    score: float
    first: int
    last: int


class LicenseMatcher:
    """Match text against template bigram sets, using an inverted index from bigrams to templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_dice: float = MIN_DICE
    ):
        if not 0 < min_dice <= 1:
            raise ValueError("the least Dice coefficient must be above 0 and at most 1")
        if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates may hold {_MAX_TEMPLATE_CHARS} characters in all"
            )
        self._templates = templates
        self._min_dice = min_dice
        # Minimum size ratio of the smaller set (or the intersection) to the other set needed to reach the threshold.
        self._min_ratio = min_dice / (2 - min_dice) - 1e-9
        self._bigrams = [
            frozenset(pairwise(normalized_words(template.text)))
            for template in templates
        ]
        self._keywords = [
            frozenset(normalized_words(template.keywords)) for template in templates
        ]
        self._holders = defaultdict(list)
        for template_idx, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_idx)

    def find(self, text: str) -> list[LicenseFinding]:
        """Return non-overlapping matches that meet the threshold, preferring higher scores."""
        words = normalized_words(text)
        matches = sorted(
            self._matches(words),
            key=lambda m: (-m.score, -m.size, m.first, m.template, m.last),
        )
        if not matches:
            return []
        findings = []
        covered = bytearray(len(words))
        spans = _word_spans(text)
        for template, _, score, first, last in matches:
            if 1 not in covered[first : last + 1]:
                covered[first : last + 1] = b"\1" * (last + 1 - first)
                findings.append(
                    LicenseFinding(
                        template.license,
                        template.category,
                        score,
                        spans[first][0],
                        spans[last][1],
                    )
                )
        return findings

    def _matches(self, words: list[str]) -> Iterator[_Match]:
        indexed_bigrams = self._holders.keys() & pairwise(words)
        overlap_counts = Counter(
            chain.from_iterable(map(self._holders.get, indexed_bigrams))
        )
        candidates = [
            idx
            for idx, count in overlap_counts.items()
            if count >= self._min_ratio * len(self._bigrams[idx])
        ]
        if not candidates:
            return
        # The trailing None is a sentinel for lookups past either end of the text.
        bigrams = [*pairwise(words), None]
        positions = defaultdict(list)
        for position, bigram in enumerate(bigrams):
            if bigram in indexed_bigrams:
                positions[bigram].append(position)
        for template_idx in candidates:
            template_bigrams = self._bigrams[template_idx]
            for start in chain.from_iterable(
                map(positions.get, template_bigrams & indexed_bigrams)
            ):
                if bigrams[start - 1] not in template_bigrams:
                    yield from self._passages(bigrams, start, template_idx)

    def _passages(
        self, bigrams: list, start: int, template_idx: int
    ) -> Iterator[_Match]:
        """Yield a template's matches that begin with the run of shared bigrams at ``start``.

        Adding a shared bigram never lowers the score, so the best passages begin and end with complete runs.
        The scan stops once every bigram of the initial run has recurred, since a later start scores at least
        as well. This keeps repetitive text cheap to scan.
        """
        template_bigrams = self._bigrams[template_idx]
        initial_run = set()
        shared = set()
        unmatched = set()
        max_unmatched = len(template_bigrams) / self._min_ratio - len(template_bigrams)
        for position in range(start, len(bigrams) - 1):
            bigram = bigrams[position]
            (shared if bigram in template_bigrams else unmatched).add(bigram)
            (initial_run.discard if unmatched else initial_run.add)(bigram)
            if len(unmatched) > max_unmatched or not initial_run:
                return
            if (
                bigram in template_bigrams
                and bigrams[position + 1] not in template_bigrams
            ):
                score = (
                    2
                    * len(shared)
                    / (len(shared) + len(unmatched) + len(template_bigrams))
                )
                if score >= self._min_dice and self._keywords[template_idx].issubset(
                    chain.from_iterable(shared)
                ):
                    yield _Match(
                        self._templates[template_idx],
                        len(template_bigrams),
                        score,
                        start,
                        position + 1,
                    )


def normalized_words(text: str) -> list[str]:
    """Tokenize into lowercase words and numbers, normalizing spellings and dropping punctuation and comment markers."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return _WORD_PATTERN.findall(text)


def _word_spans(text: str) -> list[tuple[int, int]]:
    """Return the span of the whitespace-delimited source token for each word from ``normalized_words``."""
    return [
        token.span()
        for token in _NON_WHITESPACE_PATTERN.finditer(text)
        for _ in normalized_words(token[0])
    ]
