"""Tests for the corpus query CLI."""

import pytest

from logtally.llm.cli import main
from logtally.llm.queries import QUERIES
from logtally.llm.token_files import TokenStore
from tests.comparing import rows
from tests.llm.corpora import documents


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{query.__name__}: {query.__doc__}" in help_text for query in QUERIES)


def test_query_writes_output_and_retains_token_files(spark, tmp_path):
    documents(spark, ["one text", "and another"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "stored_token_ids",
            str(tmp_path),
            f"--output={tmp_path}/rows",
            f"--keep={tmp_path}/kept",
        ],
        spark,
    )
    (token_dir,) = (tmp_path / "kept").iterdir()
    output_df = spark.read.parquet(f"{tmp_path}/rows")
    assert (
        rows(TokenStore(spark, str(token_dir)).read().drop("ids"))
        == rows(output_df.drop("ids_crc32"))
        != []
    )
