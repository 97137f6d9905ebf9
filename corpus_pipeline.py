"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the full output of the previous stage. All stages except the last preserve their
input columns, including extra ones, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import language, packing, quality, secret_scan, simhash
from logtally.llm.corpus import read_documents
from logtally.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from logtally.plans.outputs import write_output


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_by_policy(docs, quality.STANDARD_POLICY)


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents with no dominant language.

    The filter ignores a document's own label, null or not. Documents with no letters are always dropped.
    """
    return language.filter_by_language(
        docs, language.train_language_model(docs.filter(~language.is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact duplicates, near-duplicates or repeated rows."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All documents are kept; those without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Null text yields only the end-of-document token.

    Returns one row per piece, with its position and token IDs. Use ``packing.assemble_sequences`` to
    concatenate the pieces into sequences.
    """
    packed_df = packing.pack(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_output(stage(spark, docs, data_dir), name)
    return docs
