"""Jobs that compute recency, frequency and monetary (RFM) features and quartile scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import monitoring, reports, saved_runs, scoring
from buyerscope.operators.accounts import join_accounts
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.operators.features import build_features, build_pooled_features
from buyerscope.plans.intake import transactions_scan
from buyerscope.plans.retailer import TILL_TABLE, WEB_SHOP_TABLE, Retailer
from buyerscope.settings import ANALYSIS_DATE
from buyerscope.sources import uploads
from buyerscope.sources.scratch import materialize
from buyerscope.sources.tables import as_transactions, read_table

ORDERS_ANALYSIS_DATE = date(2001, 8, 2)
EVENTS_ANALYSIS_DATE = date(2024, 1, 31)
PROFILE_PERCENTS = (1, 25, 50, 75, 90, 99)
ACTIVITY_DAYS = (date(2024, 1, 1), date(2025, 12, 31))
ACTIVITY_WINDOWS = (30, 90, 365)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since the last order, order count and total spend per till customer."""
    return Retailer(spark, data_dir).features(TILL_TABLE)


def rfm_features_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per customer across till, web shop and uploaded transactions."""
    retailer = Retailer(spark, data_dir)
    uploaded_orders = uploads.get_valid_transactions(
        uploads.validate_lines(retailer.table("transaction_files"))
    )
    sources = [
        retailer.table(TILL_TABLE),
        retailer.table(WEB_SHOP_TABLE),
        uploaded_orders,
    ]
    return build_pooled_features(sources, ANALYSIS_DATE)


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each till customer's exact global rank on each RFM feature."""
    return scoring.rank_features(rfm_features(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartile scores from 1 to 4 for each till customer."""
    return scoring.score_features(rfm_features(spark, data_dir))


def rfm_scores_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from an order table with source-specific column names and integer IDs."""
    orders = valid_transactions(transactions_scan(spark, data_dir))
    return scoring.score_features(build_features(orders, ORDERS_ANALYSIS_DATE))


def rfm_scores_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores per user from the purchase events in an event log."""
    events = read_table(spark, data_dir, "events").filter("event_type = 'purchase'")
    orders = valid_transactions(as_transactions(events, "user_id", "ts", "value"))
    return scoring.score_features(build_features(orders, EVENTS_ANALYSIS_DATE))


def rfm_scores_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers within each market, keeping the overall RFM score for comparison."""
    retailer = Retailer(spark, data_dir)
    overall_scores = rfm_scores(spark, data_dir).withColumnRenamed(
        "rfm_score", "overall_rfm_score"
    )
    with_market = join_accounts(
        overall_scores.drop(*scoring.SCORE_COLUMNS),
        retailer.table("shoppers"),
        "market",
    )
    market_scores = scoring.score_features(
        materialize(with_market, "features"), ["market"]
    )
    return market_scores.select(
        "customer_id", "market", *scoring.SCORE_COLUMNS, "overall_rfm_score"
    )


def rfm_scores_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores for each saved run's lookback period and analysis date."""
    retailer = Retailer(spark, data_dir)
    return saved_runs.score_runs(
        retailer.table("run_settings"), retailer.orders(TILL_TABLE)
    )


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and spend for every R, F and M score combination, for a heat map."""
    return reports.score_grid(rfm_scores(spark, data_dir))


def score_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each score's value range and the number of customers scored by a tie-break."""
    return reports.score_boundaries(rfm_scores(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend by customer percentile."""
    return reports.spend_concentration(rfm_features(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartiles to avoid the cost of exact ranking."""
    return scoring.compute_approximate_scores(rfm_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the RFM features per market."""
    retailer = Retailer(spark, data_dir)
    with_market = join_accounts(
        retailer.features(TILL_TABLE), retailer.table("shoppers"), "market"
    )
    return reports.approximate_quantiles(with_market, "market", PROFILE_PERCENTS)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers over each day's trailing 30, 90 and 365 days."""
    orders = Retailer(spark, data_dir).orders(TILL_TABLE)
    return monitoring.active_customers(orders, *ACTIVITY_DAYS, ACTIVITY_WINDOWS)
