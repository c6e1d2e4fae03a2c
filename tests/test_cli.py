"""Tests for the command-line interface."""

import pytest

from tests.support import to_multiset
from tillbook import catalog
from tillbook.cli import main
from tillbook.plans import sales

pytestmark = pytest.mark.usefixtures("spark")


def test_analysis_accepts_parameters_and_writes_to_named_subdirectory(
    spark, messy_shop, tmp_path
):
    path_args = ["--input", str(messy_shop), "--output", str(tmp_path)]
    query_args = ["--pattern", "%Apple%", "--year", "null", "--k", "3"]
    assert main(["top_regions_by_sales", *path_args, *query_args]) == 0
    expected = sales.top_regions_by_sales(
        spark, messy_shop, pattern="%Apple%", year=None, k=3
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "top_regions_by_sales"))
    ) == to_multiset(expected)


def test_job_that_writes_tables_requires_output_argument(messy_shop, capsys):
    with pytest.raises(SystemExit):
        main(["build_order_facts", "--input", str(messy_shop)])
    assert "--output" in capsys.readouterr().err
