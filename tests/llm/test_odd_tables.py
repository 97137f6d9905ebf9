"""Test all text operators on empty input, null IDs, duplicate rows, invalid UTF-8 and column name collisions."""

import pytest
from pyspark.sql import functions as F

from logtally.folders import create_scratch_folder
from logtally.llm import (
    bpe,
    language,
    licenses,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from logtally.llm.corpus import resolve_tokenizer_path
from logtally.llm.token_counts import count_tokens
from logtally.llm.token_files import TokenStore
from tests.comparing import rows
from tests.llm.corpora import CLASHING_NAMES, documents


def stored_and_read(docs):
    store = TokenStore(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "tokens")
    )
    store.write(docs, resolve_tokenizer_path(queries.WORD_TOKENIZER), end_id=2)
    return store.read()


def packed(docs):
    return packing.pack(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


def identified(docs):
    return language.identify_languages(
        docs, language.train_language_model(docs, language.TrainingConfig(steps=2))
    )


ROW_WISE_OPERATORS = {
    "token counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.PIECE_MODEL)
    ),
    "secrets": secret_scan.scan_secrets,
    "languages": identified,
    "quality": quality.build_ledger,
    "bpe": lambda docs: bpe.round_trip(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER)
    ),
    "licences": licenses.scan_licenses,
}
OPERATORS = ROW_WISE_OPERATORS | {
    "simhash": simhash.near_duplicates,
    "files": stored_and_read,
    "packing": packed,
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    texts = ["twice", "twice", None, "", "other", "broken"]
    ids = [1, 1, 2, None, 1, 3]
    docs = documents(spark, texts, ids, lang=["x", "x", *[None] * 4])
    # Deliberately inject invalid UTF-8 bytes.
    corrupted_text = F.when(
        F.col("doc_id") == 3, F.lit(b"caf\xe9 \xff").cast("string")
    ).otherwise(F.col("text"))
    colliding_cols = dict.fromkeys(CLASHING_NAMES, F.create_map(F.lit(1), F.lit(2)))
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    docs.withColumns({"text": corrupted_text, **colliding_cols}).write.parquet(path)
    return spark.read.parquet(path)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row(odd_docs, name):
    result = OPERATORS[name](odd_docs).toArrow()
    assert rows(result.select(["doc_id"])) == [(None,), (1,), (1,), (1,), (2,), (3,)]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(odd_docs, name):
    assert OPERATORS[name](odd_docs.filter("doc_id > 3")).collect() == []


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_prune_columns_and_run_in_one_pass_without_shuffle(
    odd_docs, name
):
    plan = get_executed_plan(ROW_WISE_OPERATORS[name](odd_docs))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert plan.count("EvalPython") + plan.count("MapInArrow") == (name != "secrets")
