"""Tests for launching predefined jobs by name."""

from pathlib import Path

import pytest

from buyerscope.plans import launcher
from buyerscope.plans.intake_sql import CLEANING_REPORT, INGEST_TRANSACTION_FILES
from tests.tables import assert_matches_sql


def test_result_is_written_under_job_name(spark, odd, tmp_path):
    launcher.main(["cleaning_report", odd, str(tmp_path)], spark)
    report_df = spark.read.parquet(f"{tmp_path}/results/cleaning_report.parquet")
    assert_matches_sql(report_df, CLEANING_REPORT, odd)


def test_job_tables_persist_in_output_dir_across_runs(spark, odd, tmp_path):
    for _ in range(2):
        launcher.main(["ingest_transaction_files", odd, str(tmp_path)], spark)
    ingested_df = spark.read.parquet(
        f"{tmp_path}/results/ingest_transaction_files.parquet"
    )
    assert_matches_sql(ingested_df, INGEST_TRANSACTION_FILES, odd)
    assert len(list(tmp_path.glob("transactions/data/*"))) == 1


def test_help_and_docs_describe_every_job(capsys):
    with pytest.raises(SystemExit):
        launcher.main(["--help"])
    help_text = capsys.readouterr().out
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in launcher.all_jobs().items():
        assert name in help_text
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in job_docs
