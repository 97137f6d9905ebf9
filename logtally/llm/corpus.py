"""Corpus table readers, tokenizer path resolution, and helpers for DataFrames with arbitrary extra columns."""

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.folders import Folder
from logtally.functions.columns import ColumnOrName, as_column
from logtally.sources.datasets import table_path

_SMALL_BYTES_PER_CORE = 8 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A table with only a few small files is repartitioned across all cores, since its scan would use only one.
    """
    path = table_path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = (
        len(docs.inputFiles()) < num_cores
        and Folder(spark, path).size() < num_cores * _SMALL_BYTES_PER_CORE
    )
    return docs.repartition(num_cores) if is_small else docs


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path, in ``TOKENIZER_DIR`` by default. It must be readable on every executor."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Return a hash of each row's values, for use as a deterministic tiebreaker."""
    columns = []
    for name, dtype in df.dtypes:
        if name not in without:
            column = F.col("`" + name.replace("`", "``") + "`")
            columns.append(
                column.cast("string")
                if "map<" in dtype or "variant" in dtype
                else column
            )
    return F.xxhash64(*columns)
