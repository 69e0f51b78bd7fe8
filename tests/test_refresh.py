"""End-to-end refresh from CSV extracts to warehouse, report, charts and exports, including failure handling."""

import csv
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tillbook import cli
from tillbook.plans import report
from tillbook.plans.refresh import StageFailedError, full_refresh
from tillbook.sources import parquet
from tillbook.sources.csv import write_csv
from tillbook.sources.extracts import EXTRACT_NAMES
from tillbook.sources.parquet import read_input


def list_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def extracts(spark, odd_folder, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("extracts")
    for name in EXTRACT_NAMES:
        write_csv(
            read_input(spark, odd_folder, f"raw_{name}"),
            f"{folder}/{name}.csv",
            keep_empty_text=True,
        )
    return folder


def test_invalid_extract_fails_first_stage_and_skips_downstream_stages(
    spark, extracts, tmp_path, capsys
):
    shutil.copytree(extracts, tmp_path / "in")
    (tmp_path / "in" / "stores.csv" / "more.csv").write_text("shop,town\n1,Ayr\n")
    assert cli.main(["refresh", f"{tmp_path}/in", f"{tmp_path}/out"]) == 1
    assert "stage warehouse_load failed" in capsys.readouterr().err
    assert not [path for path in (tmp_path / "out").iterdir() if path.is_dir()]


def test_refresh_error_lists_missing_extracts(spark, tmp_path):
    with pytest.raises(StageFailedError, match="lacks transactions.csv, customers.csv"):
        full_refresh(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")


def test_cli_applies_valid_options_and_rejects_invalid_options(
    spark, odd_folder, capsys
):
    assert (
        cli.main(["query", "revenue_heatmap", odd_folder, "--set", "years=2019,2025"])
        == 0
    )
    assert "|month|revenue_2019|revenue_2025|" in capsys.readouterr().out
    for setting in ["colour=red", "as_of=tomorrow"]:
        assert cli.main(["query", "rfm_scores", odd_folder, "--set", setting]) == 1
        assert "the options are: as_of" in capsys.readouterr().err
