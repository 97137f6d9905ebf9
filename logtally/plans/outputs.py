"""Output locations for the tables, topics and checkpoints written by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from logtally.folders import (
    Folder,
    ManagedFolder,
    create_scratch_folder,
    materialize_parquet,
)

OUTPUT_DIR_SETTING = "spark.logtally.outputDir"


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Create a persistent folder under the configured output directory, or a scratch folder if none is set."""
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    return (
        ManagedFolder(Folder(spark, root), label).create().path
        if root
        else create_scratch_folder(spark, label)
    )


def write_output(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new output folder as Parquet and read it back."""
    return materialize_parquet(df, new_output_folder(df.sparkSession, label))
