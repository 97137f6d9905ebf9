"""Tests for quality metrics, and for the policies and ablations derived from the ledger's failure bitmask."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.llm import quality, queries
from logtally.llm.statements import BASE_QUALITY_METRICS_SQL
from tests.comparing import assert_matches_sql, records, rows
from tests.llm.corpora import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)

CLEAN_TEXT = generate_prose(1, 200)
WORDS = CLEAN_TEXT.split()

# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]) + ".",
    "repeated_phrases": " ".join(WORDS[:40] * 3) + ".",
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "few_letter_words": " ".join(f"{i + 100} {word}" for i, word in enumerate(WORDS)),
    "shouting": CLEAN_TEXT.upper(),
    "repeated_line_text": CLEAN_TEXT + f"\n{'x' * 400}." * 3,
    "repeated_lines": CLEAN_TEXT + "".join(f"\nok.\nline{i}." for i in range(30)),
    "unfinished_lines": CLEAN_TEXT.replace(".", ""),
    "too_long": " ".join(f"w{i}" for i in range(100_001)) + ".",
}


def test_each_rule_sets_a_distinct_failure_bit(spark):
    ledger = quality.build_ledger(
        documents(
            spark,
            [
                *LOW_QUALITY_TEXTS.values(),
                CLEAN_TEXT,
                None,
                "",
                " ".join(WORDS[:50]) + ".",
            ],
        )
    )
    assert list(LOW_QUALITY_TEXTS) == list(quality.QUALITY_RULES)
    assert collect_by_doc_id(ledger, "failures") == [
        *(1 << bit for bit in range(len(LOW_QUALITY_TEXTS))),
        0,
        1,
        1,
        0,
    ]
    assert collect_by_doc_id(
        quality.apply_policy(ledger, quality.STRICT_POLICY), "reasons"
    )[: len(LOW_QUALITY_TEXTS)] == list(LOW_QUALITY_TEXTS)


@pytest.mark.parametrize("policy", quality.POLICIES)
def test_policy_applies_only_its_own_rules(spark, policy):
    docs = documents(spark, LOW_QUALITY_TEXTS.values())
    expected = [rule not in policy.rules for rule in LOW_QUALITY_TEXTS]
    assert (
        collect_by_doc_id(
            quality.apply_policy(quality.build_ledger(docs), policy), "kept"
        )
        == expected
    )
    filtered_df = quality.filter_by_policy(docs, policy).select("doc_id")
    assert rows(filtered_df) == [
        (doc_id,) for doc_id, is_kept in enumerate(expected) if is_kept
    ]


def test_ablations_match_reevaluation_with_one_rule_toggled(spark):
    masks = [0, 0, 1, 1, 3, 4, 4, 4, 36, 128, 132, 256, 384, 512]
    ledger = spark.createDataFrame(
        [(mask, quality.STRICT_POLICY.mask, 10) for mask in masks],
        "failures long, evaluated long, n_words long",
    )

    def count_passing(rules):
        return sum(
            not any(
                mask >> list(quality.QUALITY_RULES).index(rule) & 1 for rule in rules
            )
            for mask in masks
        )

    ablations = records(quality.ablations(ledger))
    assert len(ablations) == len(quality.POLICIES) * len(quality.QUALITY_RULES)
    for row in ablations:
        rules = set(quality.POLICIES[row["policy_version"] - 1].rules)
        assert row["kept"] == count_passing(rules)
        assert row["failing"] == len(masks) - count_passing([row["rule"]])
        assert (
            row["decided"]
            == abs(count_passing(rules ^ {row["rule"]}) - count_passing(rules))
            == row["decided_words"] / 10
        )
    assert set(
        rows(quality.ablations(ledger.limit(0)).select("documents", "decided"))
    ) == {(0, 0)}


def test_stale_ledger_is_rejected_until_rules_are_reevaluated(spark):
    ledger = materialize(
        quality.build_ledger(
            documents(spark, [CLEAN_TEXT, LOW_QUALITY_TEXTS["shouting"], None])
        ),
        "ledger",
    )
    stale_columns = {
        "failures": quality.BASE_POLICY.violations(),
        "evaluated": F.lit(quality.BASE_POLICY.mask),
    }
    stale_ledger = materialize(ledger.withColumns(stale_columns), "older")
    assert collect_by_doc_id(
        quality.apply_policy(stale_ledger, quality.BASE_POLICY), "kept"
    ) == [True, True, False]
    for transform in (quality.apply_policy, quality.ablations):
        with pytest.raises(SparkRuntimeException, match="older than a rule"):
            transform(stale_ledger).collect()
    assert rows(quality.evaluate_rules(stale_ledger)) == rows(ledger)


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_dull"):
        quality.QualityPolicy(4, ("too_dull",))


def test_quality_metrics_match_sql(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        "a a a",
        "a a a a",
        "a b c",
        "x a b c y a b c",
        "l\n \nl\n \nl \nl\r\nl",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (sample_dir, str(tmp_path)):
        result = queries.document_quality(spark, data_dir)
        assert_matches_sql(
            result.select(result.columns[:7]), BASE_QUALITY_METRICS_SQL, data_dir
        )


def test_standard_policy_matches_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(Path(sample_dir) / "labels.parquet").to_pylist()
    }
    for row in records(queries.document_quality(spark, sample_dir)):
        if row["doc_id"] in labels:
            assert row["kept"] == (
                labels[row["doc_id"]] == 1 and not row["base_failed"]
            )
