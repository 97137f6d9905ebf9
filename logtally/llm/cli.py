"""Run a corpus query on the ``documents`` or ``embeddings`` of a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logtally.llm.queries import QUERIES
from logtally.plans.outputs import OUTPUT_DIR_SETTING
from logtally.session import build_session, overridden


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query and print or save the result."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="logtally.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="save all rows to this new Parquet folder instead of printing"
    )
    parser.add_argument(
        "--keep",
        help="keep the token files or the ledger that the query writes in this folder",
    )
    args = parser.parse_args(argv)

    spark = spark or build_session(f"logtally {args.name}")
    with overridden(spark, {OUTPUT_DIR_SETTING: args.keep} if args.keep else {}):
        result = queries[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
