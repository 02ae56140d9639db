"""Report tests on small datasets with hand-computed expected values."""

import math
from datetime import date

from pytest import approx

from buyerscope.operators import (
    diagnostics,
    history,
    labels,
    monitoring,
    reports,
    retention,
)
from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.features import monthly_totals, build_pooled_features
from buyerscope.operators.saved_runs import validate_runs, score_runs
from tests.six_customers import SIX_CUSTOMERS, SIX_SCORED, make_clustered_customers
from tests.tables import RAW_SCHEMA, at, orders, collect_sorted_rows

SNAPSHOT_SCHEMA = "as_of date, customer_id string, segment string, monetary double"
SEGMENT_SCHEMA = "customer_id string, segment string"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


def test_cohort_retention_uses_calendar_months(spark):
    order_rows = [
        ("A", "2025-01-31 23:59", 1.0),
        ("A", "2025-02-01", 2.0),
        ("A", "2025-02-02", 4.0),
    ]
    order_rows += [("B", "2025-01-01", 8.0), ("C", "2025-02-01", 16.0)]
    assert collect_sorted_rows(
        retention.compute_cohort_retention(orders(spark, *order_rows))
    ) == [
        (JANUARY, 0, 2, 2, 1.0, 9.0),
        (JANUARY, 1, 2, 1, 0.5, 6.0),
        (FEBRUARY, 0, 1, 1, 1.0, 16.0),
    ]


def test_retention_horizon_includes_start_and_excludes_end(spark):
    segments_df = create_local_table(spark, [("A", "x"), ("B", "x")], SEGMENT_SCHEMA)
    rows = ("A", "2025-01-01", 2.0), ("B", "2025-01-31", 4.0), ("B", "2024-12-31", 8.0)
    orders_df = orders(spark, *rows)
    assert collect_sorted_rows(
        retention.compute_segment_retention(segments_df, orders_df, JANUARY, [30, 31])
    ) == [
        ("x", 30, 2, 1, 0.5, 2.0, 1.0),
        ("x", 31, 2, 2, 1.0, 6.0, 3.0),
    ]


def test_customer_is_overdue_after_more_than_twice_the_median_gap(spark):
    order_days = {"A": [1, 1, 3, 7, 17], "B": [14, 16], "C": [5]}
    order_rows = [
        (customer_id, f"2025-01-{day:02d}", 1.0)
        for customer_id, days in order_days.items()
        for day in days
    ]
    assert collect_sorted_rows(
        retention.compute_purchase_gaps(orders(spark, *order_rows), "2025-01-23")
    ) == [
        ("A", 4, 4.0, 3.0, 10.0, False),
        ("B", 1, 2.0, 2.0, 2.0, True),
    ]


def test_feed_quality_counts_rows_over_168_hours_late_and_exact_duplicates(spark):
    timestamps = [
        "2025-01-01",
        "2024-12-31 23:59:59.999999",
        "2025-01-08",
        "2025-01-08 00:00:01",
    ]
    rows = [("A", order_ts, "1", None, None) for order_ts in (*timestamps, "soon")]
    rows += [("A", "2025-01-01", "0", None, note) for note in (None, "", "x", "x")]
    schema = (
        f"{RAW_SCHEMA}, sales_channel string, note string, received_at timestamp_ntz"
    )
    feed_df = create_local_table(
        spark, [(*row, at("2025-01-08")) for row in rows], schema
    )
    (daily_metrics,) = collect_sorted_rows(monitoring.feed_quality(feed_df))
    assert daily_metrics == (date(2025, 1, 8), "unknown", 9, 1, 4, 4, 1, 1, 1)


def test_drift_bins_use_baseline_deciles_as_upper_bounds(spark):
    order_rows = [(str(n), "2025-01-31", float(n)) for n in range(1, 11)]
    order_rows += [("A", "2025-02-28", 3.0), ("B", "2025-02-01", 3.01)]
    drift_df = monitoring.feature_drift(
        orders(spark, *order_rows), (JANUARY, FEBRUARY), (FEBRUARY, MARCH)
    )
    bins = collect_sorted_rows(drift_df.filter("feature = 'monetary'").drop("feature"))
    assert [row[:3] for row in bins] == [(n, 1, int(n in (3, 4))) for n in range(1, 11)]
    assert bins[2][3] == approx((1.5 / 7 - 0.1) * math.log(15 / 7))


def test_segment_migration_and_validity_periods(spark):
    segment_history = {"A": "xxyx", "B": " yyy", "C": "x  y"}
    months = JANUARY, FEBRUARY, MARCH, APRIL
    rows = [
        (month, customer_id, segment, 1.5)
        for customer_id, segments in segment_history.items()
        for month, segment in zip(months, segments, strict=True)
        if segment != " "
    ]
    snapshots_df = create_local_table(spark, rows, SNAPSHOT_SCHEMA)
    assert collect_sorted_rows(history.migration(snapshots_df, JANUARY, APRIL)) == [
        ("New", "y", 1, 1.5, 1.0),
        ("x", "x", 1, 1.5, 0.5),
        ("x", "y", 1, 1.5, 0.5),
    ]
    assert collect_sorted_rows(
        history.build_validity_periods(snapshots_df.filter("customer_id < 'C'"))
    ) == [
        ("A", JANUARY, MARCH, "x", 2),
        ("A", MARCH, APRIL, "y", 1),
        ("A", APRIL, None, "x", 1),
        ("B", FEBRUARY, None, "y", 3),
    ]


def test_previous_revenue_is_zero_after_month_without_orders(spark):
    order_rows = [
        ("A", "2025-01-05", 1.0),
        ("A", "2025-02-05", 2.0),
        ("A", "2025-04-05", 4.0),
    ]
    totals_df = monthly_totals(orders(spark, *order_rows, ("B", "2025-02-28", 6.0)))
    revenue_df = reports.compute_monthly_revenue(
        totals_df, create_local_table(spark, [("A", "x"), ("B", "y")], SEGMENT_SCHEMA)
    )
    assert collect_sorted_rows(revenue_df) == [
        (JANUARY, "x", 1, 1, 1.0, 1.0, 0.0),
        (FEBRUARY, "x", 1, 1, 2.0, 0.25, 1.0),
        (FEBRUARY, "y", 1, 1, 6.0, 0.75, 0.0),
        (APRIL, "x", 1, 1, 4.0, 1.0, 0.0),
    ]


def test_cube_distinguishes_market_named_all_from_grand_total(spark):
    expressions = (
        "if(cluster = 0, 'all', 'North') AS market",
        "nullif(cluster = 0, false) AS opt_in",
    )
    customers_df = make_clustered_customers(spark, [0, 0, 0, 1, 1, 1]).selectExpr(
        "*", *expressions
    )
    metric_columns = (
        "customers",
        "opted_in",
        "total_monetary",
        "avg_frequency",
        "median_monetary",
    )
    cube_df = reports.dashboard_cube(customers_df, ["market"])
    assert collect_sorted_rows(cube_df, "rollup_level", "market", *metric_columns) == [
        (0, "North", 3, 0, 825.0, 4 / 3, 20.0),
        (0, "all", 3, 3, 800.0, 2.0, 100.0),
        (1, "all", 6, 3, 1625.0, 10 / 6, 100.0),
    ]


def test_score_reports_on_six_customers(spark):
    scored_df = make_clustered_customers(spark, range(6))
    boundaries_df = (
        reports.score_boundaries(scored_df)
        .filter("feature = 'monetary'")
        .drop("feature")
    )
    assert collect_sorted_rows(boundaries_df) == [
        (1, 2, 5.0, 20.0, 0),
        (2, 1, 100.0, 100.0, 1),
        (3, 1, 100.0, 100.0, 1),
        (4, 2, 600.0, 800.0, 0),
    ]
    grid = collect_sorted_rows(reports.score_grid(scored_df))
    assert len(grid) == 64
    assert grid[-2:] == [(4, 4, 3, 0, 0, 0.0, 0.0), (4, 4, 4, 1, 3, 600.0, 1 / 6)]
    shares = collect_sorted_rows(
        reports.spend_concentration(scored_df), "top_percent", "cumulative_share"
    )
    cumulative_spend = {17: 800, 34: 1400, 50: 1500, 67: 1600, 84: 1620, 100: 1625}
    assert shares == [
        (percent, spend / 1625) for percent, spend in cumulative_spend.items()
    ]


def test_quality_ties_are_broken_by_rfm_score_spend_frequency_and_cluster_id(spark):
    cluster_metrics = [
        (3, 9, 5, 1),
        (3, 9, 5, 1),
        (3, 9, 5, 2),
        (3, 9, 6, 0),
        (3, 10, 0, 0),
        (4, 0, 0, 0),
    ]
    columns = (
        "cluster",
        "quality_score",
        "avg_rfm_score",
        "avg_monetary",
        "avg_frequency",
    )
    rows = [(cluster, *metrics) for cluster, metrics in enumerate(cluster_metrics)]
    ranked_df = labels.rank_clusters(
        create_local_table(spark, rows, ", ".join(f"{name} long" for name in columns))
    )
    assert [
        cluster for _, cluster in collect_sorted_rows(ranked_df, "place", "cluster")
    ] == [5, 4, 3, 2, 0, 1]


def test_monetary_only_weights_rank_lapsed_high_spender_first(spark):
    profile_df = labels.cluster_profile(
        make_clustered_customers(spark, [1, 2, 2, 0, 3, 3])
    )
    results_by_weights = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(diagnostics.weight_sensitivity(profile_df))
    }
    assert len(results_by_weights) == 66
    assert results_by_weights[4, 3, 3] == (1, 3, 1, 0) and results_by_weights[
        0, 0, 10
    ] == (0, 3, 0, 2)


def test_saved_runs_use_inclusive_date_range_and_report_first_validation_error(spark):
    start_date = date(2024, 1, 1)
    end_date = date(2025, 12, 31)
    analysis_date = date(2026, 1, 1)
    run_configs = [
        ("all", start_date, end_date, analysis_date, 4, 8),
        ("backwards", end_date, start_date, start_date, 1, 1),
        ("early", start_date, end_date, end_date, 1, 1),
        ("few", start_date, end_date, analysis_date, 5, 8),
        ("k", start_date, end_date, analysis_date, 4, 4),
        ("none", FEBRUARY, MARCH, analysis_date, 4, 8),
    ]
    base_schema = "run_name string, start_date date, end_date date, analysis_date date"
    runs_df = create_local_table(
        spark, run_configs, f"{base_schema}, min_k long, max_k long"
    )
    orders_df = orders(spark, *SIX_CUSTOMERS)
    assert collect_sorted_rows(validate_runs(runs_df, orders_df)) == [
        ("all", "ok", 10, 6, 2),
        ("backwards", "bad_date_range", 0, 0, 0),
        ("early", "bad_analysis_date", 10, 6, 1),
        ("few", "too_few_customers", 10, 6, 1),
        ("k", "bad_k_range", 10, 6, 1),
        ("none", "no_valid_rows", 0, 0, 0),
    ]
    expected = [
        (run_name, *row) for run_name in ("all", "few", "k") for row in SIX_SCORED
    ]
    assert collect_sorted_rows(score_runs(runs_df, orders_df)) == expected


def test_pooled_features_validate_each_source_and_round_after_aggregation(spark):
    raw_df = create_local_table(
        spark, [("A", "2025-12-30", "0.004"), ("B", "2025-12-31", "-1")], RAW_SCHEMA
    )
    typed_df = orders(spark, ("A", "2025-12-01", 0.004), ("B", "2025-12-01", 2.0))
    assert collect_sorted_rows(
        build_pooled_features([raw_df, typed_df], "2026-01-01")
    ) == [
        ("A", 2, 2, 0.01, 2),
        ("B", 31, 1, 2.0, 1),
    ]
