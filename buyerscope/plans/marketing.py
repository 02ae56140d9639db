"""Jobs for campaign targeting and measurement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerscope.operators import campaigns
from buyerscope.plans.retailer import TILL_TABLE, Retailer
from buyerscope.settings import ANALYSIS_DATE
from buyerscope.sources import exports
from buyerscope.sources.scratch import materialize, new_output_path


def campaign_audiences(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export a ranked audience for each planned campaign and return the combined audiences."""
    retailer = Retailer(spark, data_dir)
    planned = retailer.table("campaigns").filter(col("starts_on") >= ANALYSIS_DATE)
    audiences = campaigns.audiences(
        retailer.segments(),
        retailer.table("shoppers"),
        planned,
        retailer.table("campaign_contacts"),
        retailer.table("segment_strategies"),
    )
    audiences = materialize(audiences, "audiences")
    exports.export_audiences(
        audiences, planned, output_dir or new_output_path(spark, "export")
    )
    return audiences


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's conversion lift between its treatment and control groups."""
    retailer = Retailer(spark, data_dir)
    contacts = retailer.table("campaign_contacts")
    return campaigns.lift(
        retailer.table("campaigns"), contacts, retailer.orders(TILL_TABLE)
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's last-touch attributed revenue alongside its cost."""
    retailer = Retailer(spark, data_dir)
    contacts = retailer.table("campaign_contacts")
    orders = retailer.orders(TILL_TABLE)
    return campaigns.last_touch_attribution(
        retailer.table("campaigns"), contacts, orders
    )


def rfm_at_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time RFM features for each campaign contact, to audit targeting."""
    retailer = Retailer(spark, data_dir)
    contacts = retailer.table("campaign_contacts")
    return campaigns.features_at_contact(contacts, retailer.orders(TILL_TABLE))
