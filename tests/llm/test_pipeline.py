"""Test that each corpus pipeline stage takes effect, preserves clean documents and handles edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.folders import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)

SYLLABLES = {
    "aa": "ka lo mi ren tu sha ve dor",
    "bb": "ñi qué zó fü bé gõ jã",
    "cc": "wyx pyt hyc yp cyw xy twy",
}
# Fake credential for testing.
SECRET = "api_key: 7hJq2LmZ90xw"


@pytest.fixture(scope="module")
def corpus(spark):
    """Create synthetic documents: 0-29 are clean, 30-33 should be filtered out, and 34 contains a credential."""
    labels = list(SYLLABLES) * 10
    texts = [
        generate_prose(seed, 2000, SYLLABLES[lang]) for seed, lang in enumerate(labels)
    ]
    mixed_text = b" ".join(text.encode()[:2000] for text in texts[:3]).decode(
        errors="ignore"
    )
    texts += [
        None,
        texts[0].replace(" ", "$$ "),
        mixed_text,
        texts[1] + " ñi",
        f"{generate_prose(99, 90, SYLLABLES['aa'])} {SECRET}",
    ]
    docs = documents(spark, texts, lang=[*labels, *[None] * 5], source=["made up"] * 35)
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    docs, dropped_ids = corpus, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, "unused"), "stage")
        assert output_df.dtypes == corpus.dtypes
        dropped_ids.append(
            rows(docs.select("doc_id").exceptAll(output_df.select("doc_id")))
        )
        docs = output_df
    assert dropped_ids == [[(30,), (31,)], [(32,)], [(33,)], []]
    ((doc_id, text, _, _, n_chars),) = rows(docs.exceptAll(corpus))
    assert (doc_id, text.endswith(". [REDACTED]"), n_chars) == (34, True, len(text))

    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows(packed_df) == rows(
        corpus_pipeline.pack_sequences(spark, docs, "unused")
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_and_empty_input(spark, corpus, name):
    edge_case_df = documents(
        spark,
        EDGE_CASE_TEXTS + LONG_TEXTS,
        [None, *range(100, 99 + len(EDGE_CASE_TEXTS + LONG_TEXTS))],
    )
    docs = corpus.filter("doc_id < 3").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs = docs.union(docs).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.create_map(F.lit(1), F.lit(2)))
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, "unused")
    empty_result_df = stage(spark, docs.limit(0), "unused")
    assert {0, 1, 2} <= set(result_df.toArrow()["doc_id"].to_pylist())
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    assert (result_df.dtypes == docs.dtypes) == (
        stage is not corpus_pipeline.pack_sequences
    )
