"""Backfills of the streaming jobs.

Each backfill replays the retailer's tables in arrival order, stopping and restarting the job
between batches, and returns the job's output table. Each job writes to its own subdirectory of
``output_dir``. If that subdirectory already exists, the job resumes where the previous run ended.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from buyerscope.operators.cleaning import TRANSACTION_COLUMNS
from buyerscope.operators.model import SegmentModel
from buyerscope.operators.scaling import fit_scaler
from buyerscope.plans.retailer import TILL_TABLE, WEB_SHOP_TABLE, Retailer
from buyerscope.settings import ANALYSIS_DATE
from buyerscope.sources.scratch import materialize, new_output_path
from buyerscope.sources.stored import StoredTable
from buyerscope.sources.tables import read_table
from buyerscope.streaming.centres import build_centre_update_job
from buyerscope.streaming.conversions import build_conversion_job
from buyerscope.streaming.customers import build_feature_job, build_segment_job
from buyerscope.streaming.lapses import get_lapse_alerts, build_lapse_job
from buyerscope.streaming.replay import Feed, replay
from buyerscope.streaming.revenue import (
    build_daily_revenue_job,
    partitioned_segments,
    build_segment_activity_job,
)
from buyerscope.streaming.transactions import build_cleaning_job


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Clean incoming till transactions and write rejected rows to a quarantine table."""
    job_dir, (clean_table, quarantine_table) = _tables(
        spark, output_dir, "transactions", "quarantine"
    )
    feed = _feed(spark, data_dir, TILL_TABLE, "sales_channel", "note")
    replay(
        lambda raw: build_cleaning_job(raw, clean_table, quarantine_table),
        job_dir,
        feed,
    )
    return clean_table.read()


def stream_rfm_features(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update each till customer's RFM features as orders arrive."""
    job_dir, (table,) = _tables(spark, output_dir, "features")
    feed = _feed(spark, data_dir, TILL_TABLE)
    replay(lambda raw: build_feature_job(raw, table, ANALYSIS_DATE), job_dir, feed)
    return table.read()


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Relabel web shop customers on each purchase, using a model frozen at mid-year."""
    retailer = Retailer(spark, data_dir)
    training_features = retailer.mid_year_features()
    model = SegmentModel.freeze(
        training_features, fit_scaler(training_features), retailer.personas()
    )
    job_dir, (table,) = _tables(spark, output_dir, "segments")
    feed = _feed(spark, data_dir, WEB_SHOP_TABLE)
    replay(
        lambda purchases: build_segment_job(purchases, table, model, ANALYSIS_DATE),
        job_dir,
        feed,
    )
    return table.read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Deduplicate web shop purchases and sum daily revenue, reporting late arrivals separately."""
    job_dir, (table,) = _tables(spark, output_dir, "daily_revenue")
    feed = _feed(spark, data_dir, WEB_SHOP_TABLE, "purchase_id", "sales_channel")
    replay(lambda purchases: build_daily_revenue_job(purchases, table), job_dir, feed)
    return table.read()


def stream_segment_activity(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Aggregate till orders by segment over a 7-day sliding window.

    Used to monitor reactivation of at-risk and lost customers.
    """
    segments = Retailer(spark, data_dir).segments().select("customer_id", "segment")
    segments = materialize(segments, "segments")
    job_dir, (table,) = _tables(spark, output_dir, "segment_activity")
    feed = _feed(spark, data_dir, TILL_TABLE)
    with partitioned_segments(segments) as segment_lookup:
        replay(
            lambda raw: build_segment_activity_job(
                raw, segment_lookup, table, partitioned=True
            ),
            job_dir,
            feed,
        )
    return table.read()


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Emit an alert whenever a till customer goes 90 days without an order."""
    job_dir, (table,) = _tables(spark, output_dir, "lapses")
    replay(
        lambda raw: build_lapse_job(raw, table),
        job_dir,
        _feed(spark, data_dir, TILL_TABLE),
    )
    return get_lapse_alerts(table, ANALYSIS_DATE)


def stream_campaign_conversions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Join campaign contacts to web shop purchases within a 14-day attribution window."""
    job_dir, (table,) = _tables(spark, output_dir, "conversions")
    contacts = Feed(read_table(spark, data_dir, "campaign_contacts"), "sent_at")
    purchases = _feed(spark, data_dir, WEB_SHOP_TABLE, "purchase_id")
    replay(
        lambda *streams: build_conversion_job(*streams, table),
        job_dir,
        contacts,
        purchases,
    )
    return table.read()


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Update the persona centroids per batch of web shop purchases and return their history."""
    retailer = Retailer(spark, data_dir)
    initial_state = retailer.personas(), fit_scaler(retailer.mid_year_features())
    job_dir, (centres_table, totals_table) = _tables(
        spark, output_dir, "centres", "customer_totals"
    )
    feed = _feed(spark, data_dir, WEB_SHOP_TABLE)
    replay(
        lambda purchases: build_centre_update_job(
            purchases, *initial_state, totals_table, centres_table
        ),
        job_dir,
        feed,
    )
    return centres_table.read().withColumnRenamed("cluster_no", "cluster")


def _feed(spark: SparkSession, data_dir: str, source: str, *more_columns: str) -> Feed:
    columns = [*TRANSACTION_COLUMNS, *more_columns, "received_at"]
    return Feed(read_table(spark, data_dir, source).select(*columns), "received_at")


def _tables(
    spark: SparkSession, output_dir: str, *names: str
) -> tuple[str, list[StoredTable]]:
    """Return a job's output directory, named after its first table, and its output tables."""
    job_dir = join(output_dir or new_output_path(spark, "stream"), f"{names[0]}_stream")
    return job_dir, [StoredTable(spark, join(job_dir, name)) for name in names]
