from datetime import date

import pytest

from claimsift import cli
from claimsift.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_parser_converts_option_types():
    parser = cli.build_parser()
    options = parser.parse_args(
        ["score_daily_batches", "data", "--batch-date", "2026-02-03"]
    )
    assert options.batch_date == date(2026, 2, 3)
    options = parser.parse_args(
        [
            "train_anomaly_model",
            "data",
            "--contamination",
            "0.05",
            "--no-optional-features",
        ]
    )
    assert (options.contamination, options.optional_features, options.n_trees) == (
        0.05,
        False,
        100,
    )


def test_job_runs_with_cli_options(spark, small_data, tmp_path, output_dir, saved):
    result_path = str(tmp_path / "result")
    options = [
        "--percentile",
        "90",
        "--output-dir",
        output_dir,
        "--save-result",
        result_path,
    ]
    assert cli.main(["score_thresholds", small_data, *options]) == 0
    assert saved("thresholds")[0]["percentile"] == 90
    assert spark.read.parquet(result_path).count() == 2


def test_missing_table_is_reported_without_traceback(tmp_path, capsys):
    assert cli.main(["validate_rows", str(tmp_path)]) == 1
    assert "There is no table billing_extract" in capsys.readouterr().err
