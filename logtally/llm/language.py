"""Identify the language of texts with a recurrent network trained on the corpus's own labels."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import ColumnOrName, let
from logtally.llm.batches import (
    lengths_to_offsets,
    apply_text_kernel,
    get_string_buffers,
)
from logtally.llm.corpus import sanitize_text
from logtally.llm.recurrent import (
    PADDING_ID,
    GruWeights,
    predict_position_probabilities,
    init_network,
    train,
)
from logtally.operators.ordered import top_n_per_group
from logtally.operators.skew import lookup_join

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Split texts into fixed-size windows so that thousands can be batched regardless of text length.
_WINDOW_BYTES = 64
_WINDOW_BATCH_SIZE = 768
# Span detection labels each window with the dominant language across it and this many neighbours per side.
_SMOOTHING_WINDOWS = 2
_SPANS_SCHEMA = "array<struct<lang: string, start: long, end: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample holds one excerpt of ``excerpt_chars`` per document, from at most ``docs_per_language``
    documents per language and ``max_docs`` in total. Languages with at least ``full_share_docs`` sampled
    documents are weighted equally, and rarer ones proportionally less. Increase ``hidden`` and ``steps``
    when training on dozens of languages.
    """

    docs_per_language: int = 1000
    full_share_docs: int = 100
    max_docs: int = 50_000
    excerpt_chars: int = 512
    hidden: int = 8
    steps: int = 250
    batch_windows: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its ordered language labels and network weights."""

    languages: tuple[str, ...]
    network: GruWeights

    def predict(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over all bytes of the text.

        Ties resolve to the first language. Returns ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        return apply_text_kernel(
            self._predict, text, "struct<lang_pred: string, score: double>", 1 << 20
        )

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Segment the text by language into an array of ``lang``, ``start``, ``end`` and ``score`` structs.

        Spans are contiguous, with end-exclusive offsets in code points. Boundaries fall between 64-byte
        windows. A text that ``predict`` labels ``und`` has no spans.
        """
        return apply_text_kernel(self._spans, text, _SPANS_SCHEMA, 1 << 20)

    def to_json(self) -> str:
        """Serialize the model to JSON for storage and reuse on other corpora."""
        return json.dumps(
            {
                "languages": self.languages,
                "network": [weights.tolist() for weights in self.network],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "LanguageModel":
        """Deserialize a model written by ``to_json``."""
        payload = json.loads(text)
        return cls(
            tuple(payload["languages"]),
            GruWeights(
                *(np.array(weights, np.float32) for weights in payload["network"])
            ),
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        _, text_indices, votes = self._votes(texts)
        pooled = np.zeros((len(texts), votes.shape[1]))
        np.add.at(pooled, text_indices, votes)
        return pa.StructArray.from_arrays(
            self._named(pooled, pooled.argmax(1)), ["lang_pred", "score"]
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        windows, text_indices, votes = self._votes(texts)
        text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        positions = np.arange(len(windows))
        text_starts = text_offsets[text_indices]
        text_ends = text_offsets[text_indices + 1]
        prefix_sums = np.pad(votes.cumsum(0), ((1, 0), (0, 0)))
        low = np.maximum(positions - _SMOOTHING_WINDOWS, text_starts)
        high = np.minimum(positions + _SMOOTHING_WINDOWS + 1, text_ends)
        labels = (prefix_sums[high] - prefix_sums[low]).argmax(1)

        starts = np.flatnonzero(
            (positions == text_starts) | (labels != np.roll(labels, 1))
        )
        ends = np.append(starts, len(windows))[1:]
        languages, scores = self._named(
            prefix_sums[ends] - prefix_sums[starts], labels[starts]
        )
        char_offsets = lengths_to_offsets(
            ((windows != PADDING_ID) & (windows & 0xC0 != 0x80)).sum(1)
        )
        base_offsets = char_offsets[text_starts[starts]]
        fields = {
            "lang": languages,
            "start": char_offsets[starts] - base_offsets,
            "end": char_offsets[ends] - base_offsets,
            "score": scores,
        }
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_offsets),
            pa.record_batch(fields).to_struct_array(),
        )

    def _votes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``_to_byte_windows`` output and each window's probabilities summed over its bytes.

        Texts without letters are skipped. Column 0 represents ``und``. It stays 0, so argmax selects it only
        when no probabilities were accumulated.
        """
        should_score = pc.and_(
            pc.match_substring_regex(texts, _LETTER), bool(self.languages)
        )
        windows, text_indices = _to_byte_windows(pc.if_else(should_score, texts, ""))
        votes = np.zeros((len(windows), 1 + len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            votes[batch, 1:] = (
                predict_position_probabilities(self.network, windows[batch]).sum(0).T
            )
        return windows, text_indices, votes

    def _named(
        self, pooled: np.ndarray, labels: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        scores = pooled[np.arange(len(labels)), labels] / np.maximum(
            pooled.sum(1), 1e-9
        )
        return pa.array([UNDETERMINED, *self.languages]).take(labels), scores.round(4)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Sampling uses a hash of the text, so it does not depend on row order or partitioning, and duplicate texts
    count once per label. A spurious label on a few documents gets little weight, so it does not dilute the
    probability of their true language.
    """
    excerpts = defaultdict(list)
    for row in _sample_per_language(docs, config).collect():
        excerpts[row.lang].append(row.excerpt)
    languages = tuple(sorted(excerpts))
    rng = np.random.default_rng(config.seed)
    network = init_network(len(languages), config.hidden, rng)
    windows_by_label = [
        _to_byte_windows(pa.array(sorted(excerpts[language])))[0]
        for language in languages
    ]
    weights = np.array(
        [min(len(excerpts[language]), config.full_share_docs) for language in languages]
    )

    def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while windows_by_label:
            labels = rng.choice(
                len(windows_by_label), config.batch_windows, p=weights / weights.sum()
            )
            yield np.stack(
                [
                    windows_by_label[label][rng.integers(len(windows_by_label[label]))]
                    for label in labels
                ]
            ), labels

    train(
        network,
        sample_batches(),
        np.linspace(config.learning_rate, 0, config.steps, endpoint=False),
    )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, based only on its full text.

    A text that is null or has no letters gets ``und`` with score 0. Ties resolve to the first language.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each input row, segmenting multilingual documents by language."""
    return docs.select("doc_id", model.spans().alias("spans"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    allowed: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``allowed`` (default: any) and scores at least ``min_score``.

    A model with no languages cannot classify, so only texts without letters are dropped in that case.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    allowlist = [
        language
        for language in (model.languages if allowed is None else allowed)
        if language != UNDETERMINED
    ]
    return docs.filter(
        let(
            model.predict(),
            lambda pred: pred.lang_pred.isin(allowlist) & (pred.score >= min_score),
        )
    )


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold used to measure accuracy, based on the CRC-32 of its id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0,
        F.lit(False),
    )


def _sample_per_language(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts per language, first downsampling each map-side to about twice its quota to avoid hot keys."""
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang is not null"
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(config.seed)), 1)
    rates = labelled.groupBy("lang").agg(
        (2 * config.docs_per_language / F.approx_count_distinct(text_hash)).alias(
            "rate"
        )
    )
    downsampled = lookup_join(
        labelled, materialize(rates, "rates"), ["lang"], "inner"
    ).filter(text_hash / 2.0**63 <= F.col("rate"))

    start = 1 + text_hash % F.greatest(
        F.length(sanitize_text()) - config.excerpt_chars + 1, F.lit(1)
    )
    excerpt = F.substring(
        sanitize_text(), start.cast("int"), F.lit(config.excerpt_chars)
    ).alias("excerpt")
    excerpts = downsampled.select("lang", text_hash.alias("draw"), excerpt).distinct()
    sampled = top_n_per_group(
        excerpts, ["lang"], ["draw", "excerpt"], config.docs_per_language
    )
    return (
        sampled.orderBy("place", "lang")
        .limit(config.max_docs)
        .filter(F.col("excerpt").rlike(_LETTER))
    )


def _to_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into byte windows. Return a padded matrix of the windows and each row's source text index."""
    data, offsets = get_string_buffers(texts)
    byte_lengths = np.diff(offsets)
    window_counts = -(-byte_lengths // _WINDOW_BYTES)
    windows = np.full((window_counts.sum(), _WINDOW_BYTES), PADDING_ID, np.int16)
    shifts = lengths_to_offsets(window_counts) * _WINDOW_BYTES - offsets
    windows.reshape(-1)[
        np.arange(len(data)) + np.repeat(shifts[:-1], byte_lengths)
    ] = data
    return windows, np.repeat(np.arange(len(texts)), window_counts)
