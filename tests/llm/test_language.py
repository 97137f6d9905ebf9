"""Tests for language identification, including gradient checks and accuracy on unseen documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import language, queries, recurrent
from tests.comparing import records, rows
from tests.llm.corpora import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)

# Two of these synthetic languages share an alphabet and differ only in character order.
SYLLABLES = {
    "ahead": "abc def abd cef",
    "back": "cba fed dba fec",
    "other": "ö ün gä ße",
}
FAST_TRAINING = language.TrainingConfig(docs_per_language=10, steps=120)


def generate_language_text(lang, seed, num_words=60):
    return generate_prose(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [*["ahead"] * 60, *["back"] * 12, *["other"] * 5]
    texts = [generate_language_text(lang, seed) for seed, lang in enumerate(labels)]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], lang=[*labels, "mute", "mute", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = recurrent.GruWeights(
        *(param.astype(float) for param in recurrent.init_network(3, 4, rng))
    )
    network.embedding[:] += rng.normal(0, 0.3, network.embedding.shape)
    windows = rng.integers(5, size=(4, 9))
    labels = np.array([0, 1, 2, 1])
    windows[0, 5:] = recurrent.PADDING_ID
    for weights, gradient in zip(
        network, recurrent.loss_and_gradient(network, windows, labels)[1]
    ):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        losses = []
        for step in (1, -2):
            weights += step * perturbation
            losses.append(recurrent.loss_and_gradient(network, windows, labels)[0])
        weights += perturbation
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_classifies_unseen_texts_by_character_order(spark, model):
    labels = list(SYLLABLES) * 10
    docs = documents(
        spark,
        [
            generate_language_text(lang, 1000 + seed, 12)
            for seed, lang in enumerate(labels)
        ],
    )
    assert model.languages == tuple(SYLLABLES)
    assert (
        collect_by_doc_id(language.identify_languages(docs, model), "lang_pred")
        == labels
    )


def test_prediction_reflects_entire_long_text(spark, model):
    text = (
        generate_language_text("ahead", 1, 80_000)
        + " "
        + generate_language_text("back", 2, 160_000)
    )
    ((_, lang, score),) = rows(
        language.identify_languages(documents(spark, [text]), model)
    )
    assert lang == "back" and score == pytest.approx(2 / 3, abs=0.06)


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + 3 ?",
            generate_language_text("back", 5),
            generate_language_text("other", 6),
        ],
    )
    assert rows(language.identify_languages(docs, model))[:3] == [
        (n, "und", 0.0) for n in range(3)
    ]
    assert rows(language.filter_by_language(docs, model).select("doc_id")) == [
        (3,),
        (4,),
    ]
    assert rows(
        language.filter_by_language(docs, model, allowed=["other"]).select("doc_id")
    ) == [(4,)]


def test_rejects_text_without_dominant_language(spark, model):
    mixed_text = b"".join(
        generate_language_text(lang, 7, 500).encode()[:1500] for lang in SYLLABLES
    ).decode(errors="ignore")
    assert language.filter_by_language(documents(spark, [mixed_text]), model).isEmpty()


def test_spans_match_language_boundaries(spark, model):
    labels = ["other", "ahead", "back", "other"]
    segments = [
        generate_language_text(lang, seed, 150) + " "
        for seed, lang in enumerate(labels)
    ]
    monolingual_spans, mixed_spans = collect_by_doc_id(
        language.detect_language_spans(
            documents(spark, [segments[2], "".join(segments)]), model
        ),
        "spans",
    )
    assert [
        (span["lang"], span["start"], span["end"]) for span in monolingual_spans
    ] == [("back", 0, len(segments[2]))]
    assert [span["lang"] for span in mixed_spans] == labels and all(
        span["score"] > 0.8 for span in mixed_spans
    )
    assert [span["end"] for span in mixed_spans] == pytest.approx(
        np.cumsum(list(map(len, segments))), abs=64
    )


def test_spans_fully_cover_texts_with_letters(spark, model):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    for text, spans in zip(
        texts,
        collect_by_doc_id(
            language.detect_language_spans(documents(spark, texts), model), "spans"
        ),
    ):
        length = len(text) if any(map(str.isalpha, text or "")) else 0
        assert [0, *(span["end"] for span in spans)] == [
            *(span["start"] for span in spans),
            length,
        ]


def test_training_is_robust_to_label_noise(spark):
    labels = ["ahead", "back"] * 100
    texts = [
        generate_language_text(lang, seed)
        for seed, lang in enumerate([*labels, *["ahead"] * 6])
    ]
    docs = documents(
        spark,
        texts,
        lang=[*labels, "", "Ahead", "AHEAD", "ahead ", "ahead-x", "unknown"],
    )
    trained_model = language.train_language_model(
        docs, language.TrainingConfig(steps=120)
    )
    test_df = documents(
        spark, [generate_language_text("ahead", 1000 + seed) for seed in range(10)]
    )
    assert all(
        lang == "ahead" and score > 0.85
        for _, lang, score in rows(language.identify_languages(test_df, trained_model))
    )


def test_training_deduplicates_texts(spark, labelled):
    def train_with_copies(num_copies):
        duplicates_df = documents(
            spark,
            [generate_language_text("ahead", 500)] * num_copies,
            range(100, 100 + num_copies),
            lang=["back"] * num_copies,
        )
        return language.train_language_model(
            labelled.union(duplicates_df), FAST_TRAINING
        ).to_json()

    assert len({train_with_copies(1), train_with_copies(400)}) == 1


def test_model_is_independent_of_partitioning_and_round_trips_through_json(
    labelled, model
):
    model_json = language.train_language_model(
        labelled.repartition(5), FAST_TRAINING
    ).to_json()
    assert language.LanguageModel.from_json(model_json).to_json() == model.to_json()


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["words", "123"]).withColumn("lang", F.lit(None))
    empty_model = language.train_language_model(docs)
    assert rows(language.identify_languages(docs, empty_model)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert collect_by_doc_id(
        language.filter_by_language(docs, empty_model), "text"
    ) == ["words"]
    assert collect_by_doc_id(
        language.detect_language_spans(docs, empty_model), "spans"
    ) == [[], []]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, sample_docs, tmp_path
):
    result = records(queries.document_languages(spark, sample_dir))
    assert [row["held_out"] for row in result] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in sample_docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for row, doc in zip(result, sample_docs)
                if row["held_out"]
            ]
        )
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in result)

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mislabelled_df = docs.withColumn(
        "lang", F.when(language.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert records(queries.document_languages(spark, str(tmp_path))) == [
        pytest.approx(row, abs=2e-4) for row in result
    ]
