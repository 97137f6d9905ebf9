"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from logtally.folders import to_stream_glob
from logtally.schema import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream whose first micro-batch contains all existing files."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        to_stream_glob(table_path(data_dir, name))
    )
