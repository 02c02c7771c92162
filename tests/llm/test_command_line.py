from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from barscope.llm.__main__ import COMMANDS, main
from tests.llm.corpora import read_parquet_rows


def test_command_writes_output_and_does_not_overwrite(spark, small_tables, tmp_path):
    args = ["stated_licenses", small_tables, str(tmp_path / "licenses.parquet")]
    main(args, spark)
    assert len(read_parquet_rows(tmp_path, "licenses")) == len(
        read_parquet_rows(small_tables, "documents")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args, spark)


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in COMMANDS)
