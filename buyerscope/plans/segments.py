"""Jobs that segment customers by predefined group or persona centroid, and report on segments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators import diagnostics, labels, reports
from buyerscope.operators.accounts import join_accounts
from buyerscope.operators.cleaning import valid_transactions
from buyerscope.operators.features import (
    build_features,
    build_features_from_totals,
    merged_totals,
    monthly_totals,
)
from buyerscope.operators.filter_rules import fit_filter_rules
from buyerscope.operators.recommendations import recommend_products
from buyerscope.operators.scoring import score_features
from buyerscope.operators.segmentation import (
    CUSTOMER_COLUMNS,
    preview_customers,
    segment_customers,
)
from buyerscope.plans.retailer import TILL_TABLE, WEB_SHOP_TABLE, Retailer
from buyerscope.plans.scores import ORDERS_ANALYSIS_DATE
from buyerscope.settings import ANALYSIS_DATE
from buyerscope.sources import exports
from buyerscope.sources.dashboard import (
    Dashboard,
    DashboardFile,
    read_records,
    refresh_dashboard,
)
from buyerscope.sources.scratch import materialize, new_output_path
from buyerscope.sources.tables import as_transactions

TOP_CUSTOMERS = 100
RECOMMENDATIONS = 5

# The retailer's dashboards depend on these file names and headers.
DASHBOARD = Dashboard(
    DashboardFile(
        "synthetic_transactions.csv", ("CustomerID", "OrderDate", "TransactionAmount")
    ),
    DashboardFile(
        exports.CUSTOMERS_CSV,
        (
            "CustomerID",
            "Recency",
            "Frequency",
            "Monetary",
            "R_Score",
            "F_Score",
            "M_Score",
            "RFM_Score",
            "Cluster",
            "Segment",
            "ClusterQualityScore",
        ),
    ),
    DashboardFile(
        exports.SUMMARY_CSV,
        (
            "Segment",
            "CustomerCount",
            "AvgRecency",
            "AvgFrequency",
            "AvgMonetary",
            "AvgRFMScore",
        ),
    ),
)


def segments_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment web shop customers using the predefined persona centroids, without refitting."""
    return Retailer(spark, data_dir).segments()


def segments_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten segmented customers, ordered by ID."""
    return preview_customers(segments_from_centres(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and mean RFM metrics, in the business-defined sort order."""
    summary = reports.segment_summary(segments_from_centres(spark, data_dir))
    return summary.orderBy(labels.segment_sort_key())


def strategy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and recommended action for each segment, including empty segments."""
    retailer = Retailer(spark, data_dir)
    return reports.strategy_report(
        retailer.segments(), retailer.table("segment_strategies")
    )


def export_customers(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the customer CSV for dashboards and read it back with row numbers."""
    customers = segments_from_centres(spark, data_dir).select(*CUSTOMER_COLUMNS)
    path = exports.export_customers(
        customers, output_dir or new_output_path(spark, "export")
    )
    return exports.read_numbered_csv(spark, path, customers.schema)


def export_summary(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the segment summary to a single CSV file and read it back."""
    summary = reports.segment_summary(segments_from_centres(spark, data_dir))
    path = exports.export_summary(
        summary, output_dir or new_output_path(spark, "export")
    )
    return exports.read_csv(spark, path, summary.schema)


def publish_dashboard_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str = "",
    dashboard: Dashboard = DASHBOARD,
) -> DataFrame:
    """Refresh the three files that existing dashboards load, and return their records."""
    retailer = Retailer(spark, data_dir)
    target_dir = output_dir or new_output_path(spark, "dashboard")
    refresh_dashboard(
        retailer.orders(WEB_SHOP_TABLE), retailer.segments(), target_dir, dashboard
    )
    return reduce(
        DataFrame.union, (read_records(spark, target_dir, file) for file in dashboard)
    )


def segment_filter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the segments with up to 16 range rules, for tools that cannot run the model."""
    return fit_filter_rules(segments_from_centres(spark, data_dir))


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer in ``orders``, by segment popularity."""
    retailer = Retailer(spark, data_dir)
    columns = "o_custkey", "o_orderdate", "o_totalprice"
    orders = valid_transactions(as_transactions(retailer.table("orders"), *columns))
    customers = segment_customers(
        build_features(orders, ORDERS_ANALYSIS_DATE), retailer.personas()
    )
    line_items = retailer.table("lineitem").withColumnRenamed("l_partkey", "product_id")
    purchases = orders.join(
        line_items, orders["o_orderkey"] == line_items["l_orderkey"]
    )
    return recommend_products(customers, purchases, RECOMMENDATIONS)


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by spend in each segment, for personal outreach."""
    return reports.top_spenders(segments_from_centres(spark, data_dir), TOP_CUSTOMERS)


def segment_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics over segment, market and signup channel."""
    retailer = Retailer(spark, data_dir)
    accounts = retailer.table("shoppers")
    customers = join_accounts(
        retailer.segments(), accounts, "market", "signup_channel", "opt_in"
    )
    return reports.dashboard_cube(customers, ["segment", "market", "signup_channel"])


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical monthly revenue by current segment in a single scan of the orders."""
    retailer = Retailer(spark, data_dir)
    totals_by_month = materialize(
        monthly_totals(retailer.orders(WEB_SHOP_TABLE)), "months"
    )
    customer_totals = totals_by_month.groupBy("customer_id").agg(*merged_totals())
    features = build_features_from_totals(customer_totals, ANALYSIS_DATE)
    return reports.compute_monthly_revenue(
        totals_by_month, segment_customers(features, retailer.personas())
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label till customers by staff-assigned CRM group; ungrouped customers stay unlabelled."""
    customers = materialize(_load_scores_with_staff_groups(spark, data_dir), "grouped")
    return labels.label_customers(customers)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean features and mean scores of each CRM group."""
    return labels.cluster_profile(_load_scores_with_staff_groups(spark, data_dir))


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CRM group's profile with its derived quality score and segment label."""
    return labels.label_clusters(cluster_profile(spark, data_dir))


def cluster_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the CRM groups by descending quality score."""
    ranked = labels.rank_clusters(cluster_labels(spark, data_dir))
    return ranked.select("cluster", "place", "quality_score", "segment")


def label_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of CRM group labels to the quality score weights."""
    return diagnostics.weight_sensitivity(cluster_profile(spark, data_dir))


def _load_scores_with_staff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    retailer = Retailer(spark, data_dir)
    scores = score_features(retailer.features(TILL_TABLE))
    with_crm_group = join_accounts(scores, retailer.table("shoppers"), "crm_group")
    return with_crm_group.withColumnRenamed("crm_group", "cluster")
