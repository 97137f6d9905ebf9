"""Ready-to-run corpus queries. Each applies one operator to a full table in a data directory, as in production.

Large results are reported as digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import bpe, language, licenses, packing, quality, secret_scan, simhash
from logtally.llm.corpus import read_documents, read_embeddings, resolve_tokenizer_path
from logtally.llm.embedding_dedup import find_near_duplicate_vectors
from logtally.llm.token_counts import count_tokens
from logtally.llm.token_files import TokenStore
from logtally.llm.tokenizing import tokenize
from logtally.plans.outputs import new_output_folder, write_output

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 4,096-token context window."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return per-pattern counts, a digest of the pattern spans, and all spans."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(~language.is_held_out()))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality ledger and use it to evaluate each document against the base and standard policies."""
    ledger = write_output(
        quality.build_ledger(read_documents(spark, data_dir)), "quality-ledger"
    )
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        *("kept", "failures", "policy_version", "reasons"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and quality rule, count the documents and words whose outcome depends on that rule alone."""
    return quality.ablations(quality.build_ledger(read_documents(spark, data_dir)))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, then read them back and checksum each document's token ids."""
    store = TokenStore(spark, new_output_folder(spark, "token-files"))
    store.write(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    return store.read().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match (null if none) and a list of all its detected licenses."""
    top_finding = F.get("findings", 0)
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        *(top_finding[field].alias(field) for field in licenses.LicenseFinding._fields),
        F.size("findings").cast("long").alias("n_findings"),
        F.array_join(F.array_sort(F.array_distinct("findings.license")), ",").alias(
            "licenses"
        ),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    return packing.pack(
        build_training_pieces(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label at cosine similarity >= 0.93, and flag the first of each group as ``kept``."""
    groups_df = find_near_duplicate_vectors(read_embeddings(spark, data_dir))
    return groups_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit a training sequence, with ``ids`` and their checksum."""
    pieces = packing.split_into_pieces(
        tokenize(docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


QUERIES = (
    document_token_counts,
    document_secrets,
    simhash_groups,
    document_languages,
    document_quality,
    quality_rule_ablations,
    stored_token_ids,
    bpe_round_trip,
    document_licenses,
    packed_documents,
    embedding_groups,
)
