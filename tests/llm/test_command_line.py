"""Test the command-line interface for corpus queries."""

import pytest
from pyspark.errors import AnalysisException

from reelrank.llm import queries
from reelrank.llm.__main__ import main
from tests.support.tables import assert_rows_equal, collect_sorted_rows


def test_writes_full_result_and_rejects_existing_output_folder(spark, small, tmp_path):
    output = str(tmp_path / "report")
    main(["contamination", small, "--output", output])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["licenses", small, "--output", output])
    assert_rows_equal(
        spark.read.parquet(output),
        collect_sorted_rows(queries.benchmark_contamination(spark, small)),
    )


def test_prints_first_rows_when_output_is_omitted(spark, small, capsys):
    main(["licenses", small])
    assert "base_labels" in capsys.readouterr().out
