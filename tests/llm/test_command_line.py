"""Tests for the corpus operators' command-line interface."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.__main__ import main
from tests.support import read_table_rows


def test_writes_query_result_to_parquet(spark, tiny_data, tmp_path):
    main(["html_main_text", tiny_data, str(tmp_path / "articles")], spark)
    assert len(pq.read_table(tmp_path / "articles")) == len(
        read_table_rows(tiny_data, "pages")
    )


def test_unknown_query_prints_usage(capsys):
    with pytest.raises(SystemExit):
        main(["nonsense"])
    assert "simhash_groups" in capsys.readouterr().err
