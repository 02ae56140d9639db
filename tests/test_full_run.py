"""End-to-end tests for pipeline outputs, validation, stopping and resuming, and the CLI."""

import logging
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error
from pytest import approx

from buyerscope import cli, run
from buyerscope.operators import features
from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.labels import SEGMENTS
from buyerscope.operators.model import SegmentModel
from buyerscope.operators.scaling import SCALED_COLUMNS
from buyerscope.operators.segmentation import CUSTOMER_COLUMNS, SEGMENTED_COLUMNS
from buyerscope.plans import full_runs
from buyerscope.plans.intake_sql import CLEANING_REPORT
from buyerscope.plans.scores_sql import RFM_SCORES
from buyerscope.run import RunStopped, is_finished, run_segmentation
from buyerscope.settings import Settings
from buyerscope.sources import exports
from tests import brute_force
from tests.brute_force import (
    find_best_fit_index,
    fit_from_stored_starts,
    to_feature_matrix,
    load_web_customers,
    z_scores,
)
from tests.synthetic_shop import SyntheticShop
from tests.tables import (
    RAW_SCHEMA,
    assert_matches_sql,
    read_csv_rows,
    collect_sorted_rows,
    spark_to_pandas,
    sql_to_pandas,
)

FAST_SETTINGS = Settings(restarts=2)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_returns_customers_and_writes_all_outputs(spark, odd, tmp_path, caplog):
    result = full_runs.customer_segments(spark, odd, str(tmp_path))
    customers = spark_to_pandas(result)
    points = z_scores(to_feature_matrix(customers))
    assert tuple(result.columns) == SEGMENTED_COLUMNS
    assert_matches_sql(result.select(result.columns[:8]), RFM_SCORES, odd)
    assert customers[list(SCALED_COLUMNS)].to_numpy() == approx(points)
    brute_force.assert_valid_segmentation(customers, points)

    counts = sql_to_pandas(CLEANING_REPORT, odd).iloc[0]
    assert f"{counts['missing_cells']} missing cells" in caplog.text
    transactions = [
        row[:2] for row in read_csv_rows(tmp_path / exports.TRANSACTIONS_CSV)
    ]
    assert len(transactions) == counts["kept_rows"] and transactions == sorted(
        transactions
    )
    sorted_customers = customers.sort_values(
        ["segment", "monetary", "customer_id"], ascending=[1, 0, 1]
    )
    exported = read_csv_rows(tmp_path / exports.CUSTOMERS_CSV, CUSTOMER_COLUMNS)
    assert [row[0] for row in exported] == list(sorted_customers["customer_id"])
    segment_sizes = [
        [name, str((customers["segment"] == name).sum())] for name in SEGMENTS
    ]
    assert [
        [row[0], row[2]] for row in read_csv_rows(tmp_path / exports.STRATEGY_CSV)
    ] == segment_sizes
    summary = [row[:2] for row in read_csv_rows(tmp_path / exports.SUMMARY_CSV)]
    assert summary == [size for size in segment_sizes if size[1] != "0"]

    elbow_curve = pd.read_parquet(tmp_path / run.ELBOW_TABLE)
    assert list(elbow_curve[elbow_curve["chosen"]]["k"]) == [
        customers["cluster"].nunique()
    ]
    assert len(pd.read_parquet(tmp_path / run.PROJECTION_TABLE)) == len(customers)
    model = SegmentModel.load(spark, str(tmp_path / run.MODEL_FOLDER))
    relabelled_df = model.apply(result.select(result.columns[:4]))
    assert collect_sorted_rows(relabelled_df) == collect_sorted_rows(
        result, *relabelled_df.columns
    )
    assert is_finished(spark, str(tmp_path))


def test_resumed_job_clusters_match_brute_force_sweep(spark, odd):
    expected = load_web_customers(odd)
    fits_per_k = [
        fit_from_stored_starts(odd, z_scores(to_feature_matrix(expected)), k)
        for k in range(4, 9)
    ]
    best_fits = [fits[find_best_fit_index(fits)] for fits in fits_per_k]
    slope = (best_fits[-1].inertia - best_fits[0].inertia) / 4
    elbow_index = max(
        range(5),
        key=lambda n: abs(best_fits[0].inertia + n * slope - best_fits[n].inertia),
    )
    expected["cluster"] = best_fits[elbow_index].clusters
    labels = brute_force.labels(expected)
    rows = [(*row, *labels[row.cluster]) for row in expected.itertuples(index=False)]
    assert collect_sorted_rows(full_runs.segmentation_resume(spark, odd)) == rows


def test_stopping_resuming_and_rerunning(spark, tmp_path, monkeypatch):
    orders_df = SyntheticShop().read(spark)
    output_dir = tmp_path / "resumed"
    unreadable_df = orders_df.withColumn(
        "amount", raise_error("read again").cast("double")
    )
    uninterrupted = run_segmentation(
        orders_df, str(tmp_path / "unbroken"), FAST_SETTINGS
    )

    def run_pipeline(raw_df, settings=FAST_SETTINGS, version="v1", **options):
        return run_segmentation(
            raw_df, str(output_dir), settings, input_version=version, **options
        )

    with pytest.raises(RunStopped):
        run_pipeline(orders_df, max_passes=1)
    assert not is_finished(spark, str(output_dir)) and not list(
        output_dir.glob("*.csv")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exports, "export_summary", lambda *_: 1 / 0)
        run_pipeline(unreadable_df)
    assert not is_finished(spark, str(output_dir))

    mtimes_before_resume = get_file_mtimes(output_dir / exports.TRANSACTIONS_CSV)
    resumed = run_pipeline(unreadable_df)
    assert is_finished(spark, str(output_dir))
    assert (
        get_file_mtimes(output_dir / exports.TRANSACTIONS_CSV) == mtimes_before_resume
    )
    assert resumed.cleaning_counts == uninterrupted.cleaning_counts
    for name in (exports.CUSTOMERS_CSV, exports.SUMMARY_CSV):
        assert read_csv_rows(output_dir / name) == read_csv_rows(
            tmp_path / "unbroken" / name
        )

    mtimes_before_rerun = get_file_mtimes(output_dir)
    run_pipeline(unreadable_df)
    assert get_file_mtimes(output_dir) == mtimes_before_rerun

    for overrides in ({"version": "v2"}, {"settings": Settings(restarts=3)}):
        with pytest.raises(Exception, match="read again"):
            run_pipeline(unreadable_df, **overrides)
    assert is_finished(spark, str(output_dir))

    run_pipeline(orders_df.where("customer_id < 'CUST0101'"), version="v2")
    assert len(read_csv_rows(output_dir / exports.CUSTOMERS_CSV)) == 100


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "holds no transactions"),
        ([("A", "2025-01-01", "-1")], "no valid transaction"),
        (
            [(str(n), "2025-01-01", "1") for n in range(5)],
            "fewer than two cluster counts",
        ),
    ],
)
def test_insufficient_data_raises_and_writes_nothing(spark, tmp_path, rows, message):
    with pytest.raises(ValueError, match=message):
        run_segmentation(create_local_table(spark, rows, RAW_SCHEMA), str(tmp_path))
    assert not get_file_mtimes(tmp_path)


def test_cli_segments_web_shop_customers(spark, tiny, tmp_path, capsys):
    customers = spark_to_pandas(
        full_runs.segmentation_command(spark, tiny, str(tmp_path / "new"))
    )
    pd.testing.assert_frame_equal(customers.iloc[:, :8], load_web_customers(tiny))
    brute_force.assert_valid_segmentation(
        customers, z_scores(to_feature_matrix(customers))
    )
    assert 4 <= customers["cluster"].nunique() <= 6
    stdout = capsys.readouterr().out
    strategies = pd.read_parquet(f"{tiny}/segment_strategies.parquet")["strategy"]
    assert all(strategy in stdout for strategy in strategies)
    assert [
        f"|{customer_id}" in stdout for customer_id in customers["customer_id"][:10]
    ] == [True] * 10


def test_cli_handles_csv_with_custom_column_names_and_formats(spark, tmp_path):
    lines = [
        f'C{n % 40},{n % 28 + 1:02d}.{n % 12 + 1:02d}.2025,"{n + 1},50"'
        for n in range(150)
    ]
    (tmp_path / "orders.csv").write_text("\n".join(["Buyer No.,Day,Sum", *lines]))
    arguments = [
        f"--input={tmp_path}/orders.csv",
        "--format=csv",
        "--customer-column=Buyer No.",
    ]
    arguments += [
        "--time-column=Day",
        "--amount-column=Sum",
        "--time-format=dd.MM.yyyy",
    ]
    arguments += [
        "--decimal-comma",
        "--restarts=2",
        "--resume",
        f"--output-dir={tmp_path / 'out'}",
    ]
    assert cli.main([*arguments, "--max-passes=1"], spark) == cli.EXIT_STOPPED
    assert cli.main([*arguments, "--header=customer_id=Buyer No."], spark) == 0
    header = ["Buyer No.", "order_ts", "amount"]
    assert (
        len(read_csv_rows(tmp_path / "out" / exports.TRANSACTIONS_CSV, header)) == 150
    )
    assert len(read_csv_rows(tmp_path / "out" / exports.CUSTOMERS_CSV)) == 40


@pytest.mark.parametrize(
    "option",
    [
        "--min-k=1",
        "--max-k=4",
        "--restarts=0",
        "--analysis-date=tomorrow",
        "--max-passes=3",
    ],
)
def test_invalid_options_fail_before_writing_output(
    spark, tiny, tmp_path, caplog, option
):
    path_arguments = [
        f"--input={tiny}/purchases.parquet",
        f"--output-dir={tmp_path / 'out'}",
    ]
    assert cli.main([option, *path_arguments], spark) == cli.EXIT_FAILED
    assert caplog.records[-1].levelno == logging.ERROR and "ValueError" in caplog.text
    assert not get_file_mtimes(tmp_path)


def test_cli_requires_input_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        cli.main([f"--output-dir={tmp_path / 'out'}"], spark)
    assert not get_file_mtimes(tmp_path)


def test_run_stores_only_valid_orders_and_materializes_features_once(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.delattr(features, "materialize")
    raw_df = spark.read.parquet(f"{odd}/raw_transactions.parquet")
    with pytest.raises(RunStopped):
        run_segmentation(
            raw_df, str(tmp_path), FAST_SETTINGS, input_version="v1", max_passes=1
        )
    (checkpoint_path,) = tmp_path.glob("stages/*/transactions-*")
    (valid_count,) = sql_to_pandas(CLEANING_REPORT, odd)["kept_rows"]
    assert spark.read.parquet(str(checkpoint_path)).count() == valid_count


def test_failure_exits_with_non_zero_status():
    command = [sys.executable, "-m", "buyerscope", "--input=orders", "--min-k=1"]
    process = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=120
    )
    assert process.returncode == cli.EXIT_FAILED
    assert b"The segmentation failed." in process.stderr
