"""Jobs that track customers and their segments over time."""

from datetime import date, timedelta
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerscope.functions.times import month_starts
from buyerscope.operators import history, incremental, monitoring, prediction, retention
from buyerscope.operators.features import build_features_as_of, build_features_by_period
from buyerscope.operators.kmeans.fitting import refine
from buyerscope.operators.kmeans.lloyd import Points
from buyerscope.operators.model import SegmentModel
from buyerscope.operators.scaling import fit_scaler
from buyerscope.operators.segmentation import segment_customers, segment_each_date
from buyerscope.plans.retailer import MID_YEAR, TILL_TABLE, WEB_SHOP_TABLE, Retailer
from buyerscope.settings import ANALYSIS_DATE
from buyerscope.sources.files import publish_table
from buyerscope.sources.scratch import new_output_path
from buyerscope.sources.stored import StoredTable

FIRST_SNAPSHOT = date(2024, 2, 1)
FIRST_QUARTER = date(2024, 4, 1)
LAST_PUBLISHED = date(2025, 12, 1)
PUBLISHED_LOOKBACK = timedelta(days=365)
YEAR_BEFORE = (date(2024, 1, 1), date(2025, 1, 1))
LAST_YEAR = (date(2025, 1, 1), date(2026, 1, 1))
RETURN_HORIZONS = (30, 90, 180)
PREDICTION_DATE = date(2025, 10, 1)


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Backfill snapshots of till customers' features and scores as of each month start."""
    orders = Retailer(spark, data_dir).orders(TILL_TABLE)
    path = join(
        output_dir or new_output_path(spark, "history"), "rfm_snapshots.parquet"
    )
    return history.write_snapshots(
        orders, month_starts(FIRST_SNAPSHOT, ANALYSIS_DATE), path
    )


def incremental_rfm_merge(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally merge till orders into a stored feature table, batched by arrival quarter.

    The last batch is submitted twice to simulate a scheduler retry; the merge is idempotent.
    """
    table = StoredTable(
        spark, join(output_dir or new_output_path(spark, "merge"), "customer_totals")
    )
    batches = incremental.quarterly_deliveries(
        Retailer(spark, data_dir).orders(TILL_TABLE)
    )
    for batch in batches + batches[-1:]:
        incremental.merge_delivery(table, batch)
    return incremental.read_stored_features(table, ANALYSIS_DATE)


def segment_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge current segments into last month's published table and return only the changes."""
    target_dir = output_dir or new_output_path(spark, "published")
    table = StoredTable(spark, join(target_dir, "segments"))
    change_log = StoredTable(spark, join(target_dir, "segment_changes"))
    retailer = Retailer(spark, data_dir)
    dates = [LAST_PUBLISHED, ANALYSIS_DATE]
    periods = [(as_of - PUBLISHED_LOOKBACK, as_of) for as_of in dates]
    features = build_features_by_period(retailer.orders(WEB_SHOP_TABLE), periods)
    history.require_two_customers(features, dates)
    snapshots = segment_each_date(features, retailer.personas())
    previous_segments, current_segments = (
        snapshots.filter(col("as_of") == as_of).select("customer_id", "segment")
        for as_of in dates
    )
    if not table.exists():
        table.replace(previous_segments, batch=0)
    return history.merge_segments(table, change_log, current_segments, ANALYSIS_DATE)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and spend by segment transition over six months."""
    retailer = Retailer(spark, data_dir)
    dates = [MID_YEAR, ANALYSIS_DATE]
    features = build_features_as_of(retailer.orders(WEB_SHOP_TABLE), dates)
    history.require_two_customers(features, dates)
    return history.migration(segment_each_date(features, retailer.personas()), *dates)


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write each customer's quarterly segment history as validity periods (SCD Type 2)."""
    retailer = Retailer(spark, data_dir)
    quarter_starts = month_starts(FIRST_QUARTER, ANALYSIS_DATE, step=3)
    features = build_features_as_of(retailer.orders(WEB_SHOP_TABLE), quarter_starts)
    validity_periods = history.build_validity_periods(
        segment_each_date(features, retailer.personas())
    )
    validity_periods = validity_periods.withColumnRenamed("dates", "quarters")
    target_dir = output_dir or new_output_path(spark, "history")
    return publish_table(validity_periods, target_dir, "segment_history.parquet")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Fit and save a model on mid-year features, then load it to label current customers."""
    retailer = Retailer(spark, data_dir)
    model_dir = join(output_dir or new_output_path(spark, "saved"), "model")
    training_features = retailer.mid_year_features()
    scaler = fit_scaler(training_features)
    fit_result = refine(
        Points.of_customers(training_features, scaler), retailer.personas()
    )
    SegmentModel.freeze(training_features, scaler, fit_result.centres).save(
        spark, model_dir
    )
    return SegmentModel.load(spark, model_dir).apply(retailer.features(WEB_SHOP_TABLE))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in till customers' features to assess the need for a refit."""
    return monitoring.feature_drift(
        Retailer(spark, data_dir).orders(TILL_TABLE), YEAR_BEFORE, LAST_YEAR
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for till customer cohorts, defined by month of first order."""
    return retention.compute_cohort_retention(
        Retailer(spark, data_dir).orders(TILL_TABLE)
    )


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mid-year segments on repeat purchases within 30, 90 and 180 days."""
    retailer = Retailer(spark, data_dir)
    segmented = segment_customers(retailer.mid_year_features(), retailer.personas())
    orders = retailer.orders(WEB_SHOP_TABLE)
    return retention.compute_segment_retention(
        segmented, orders, MID_YEAR, RETURN_HORIZONS
    )


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase intervals per till customer and flag those overdue against their median."""
    return retention.compute_purchase_gaps(
        Retailer(spark, data_dir).orders(TILL_TABLE), ANALYSIS_DATE
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each till customer's 90-day purchase probability, training on the prior quarter."""
    orders = Retailer(spark, data_dir).orders(TILL_TABLE)
    return prediction.predict_repeat_purchase(orders, MID_YEAR, PREDICTION_DATE)


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each web shop customer's 90-day spend, training on the prior quarter."""
    orders = Retailer(spark, data_dir).orders(WEB_SHOP_TABLE)
    return prediction.predict_spend(orders, MID_YEAR, PREDICTION_DATE)
