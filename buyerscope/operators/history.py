"""Score and segment history: snapshots, migrations, validity periods and change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from buyerscope.functions.money import exact_sum
from buyerscope.operators.bounded import collect_small
from buyerscope.operators.features import build_features_as_of
from buyerscope.operators.scoring import score_features
from buyerscope.sources.files import publish_parts
from buyerscope.sources.scratch import materialize
from buyerscope.sources.stored import StoredTable

NEW = "New"


def write_snapshots(
    transactions: DataFrame, dates: Sequence[date], path: str
) -> DataFrame:
    """Write feature and score snapshots for the given dates and return the full stored table.

    The table is partitioned by ``as_of``. Only the partitions for these dates are overwritten.
    """
    spark = transactions.sparkSession
    snapshots = score_features(build_features_as_of(transactions, dates), ["as_of"])
    partitions = [f"as_of={day}" for day in dates]
    publish_parts(spark, path, partitions, snapshots.write.partitionBy("as_of").parquet)
    return spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)


def require_two_customers(features: DataFrame, dates: Sequence[date]) -> None:
    """Raise ``ValueError`` if any ``as_of`` date has fewer than two customers to segment."""
    counts = dict(collect_small(features.groupBy("as_of").count(), "dates"))
    if invalid_dates := [str(day) for day in dates if counts.get(day, 0) < 2]:
        raise ValueError(
            f"Fewer than two customers had ordered by {', '.join(invalid_dates)}."
        )


def migration(segments: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Aggregate customers and ``to_date`` spend by segment transition between two snapshots."""
    before = segments.filter(col("as_of") == from_date)
    after = segments.filter(col("as_of") == to_date)
    transitions = (
        after.selectExpr("customer_id", "segment AS to_segment", "monetary")
        .join(
            before.selectExpr("customer_id", "segment AS from_segment"),
            "customer_id",
            "left",
        )
        .fillna(NEW, ["from_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"), exact_sum("monetary").alias("monetary"))
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share", col("customers") / from_segment_total)


def build_validity_periods(segments: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive snapshots in the same segment into SCD Type 2 rows.

    ``valid_to`` is the start of the next period, or null for the current one. ``dates`` counts the
    snapshots in the period. Window partitions are bounded by the number of ``as_of`` dates.
    """
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("as_of")
    period_starts = segments.select(
        "customer_id",
        "as_of",
        "segment",
        row_number().over(ordered_window).alias("date_no"),
        count("*").over(customer_window).alias("date_count"),
        lag("segment").over(ordered_window).alias("previous"),
    ).filter("segment IS DISTINCT FROM previous")
    end_date_no = coalesce(lead("date_no").over(ordered_window), col("date_count") + 1)
    return period_starts.select(
        "customer_id",
        col("as_of").alias("valid_from"),
        lead("as_of").over(ordered_window).alias("valid_to"),
        "segment",
        (end_date_no - col("date_no")).alias("dates"),
    )


def segment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two customer segment tables."""
    joined = old.selectExpr(
        "customer_id", "segment AS old_segment", "true AS was_there"
    ).join(
        new.selectExpr("customer_id", "segment AS new_segment", "true AS is_there"),
        "customer_id",
        "full",
    )
    change = (
        when(isnull("was_there"), "insert")
        .when(isnull("is_there"), "delete")
        .when(expr("old_segment IS DISTINCT FROM new_segment"), "update")
    )
    diff = joined.select(
        "customer_id", change.alias("change_type"), "old_segment", "new_segment"
    )
    return diff.filter("change_type IS NOT NULL")


def merge_segments(
    table: StoredTable, change_log: StoredTable, snapshot: DataFrame, as_of: date
) -> DataFrame:
    """Merge a full snapshot into the stored customer segment table and return the changes.

    Changes are appended to ``change_log`` before they are applied, so a failure between the two
    writes loses nothing and a retry overwrites them. Neither table is written if nothing changed.
    """
    snapshot = snapshot.select("customer_id", "segment")
    existing = table.read() if table.exists() else snapshot.limit(0)
    changes = materialize(segment_changes(existing, snapshot), "segment-changes")
    if not changes.isEmpty():
        version = table.version()
        unchanged = existing.join(changes, "customer_id", "left_anti")
        upserts = changes.filter("change_type <> 'delete'").select(
            "customer_id", "new_segment"
        )
        change_log.append(changes.withColumn("as_of", lit(as_of)), version)
        table.replace(unchanged.union(upserts), version)
    return changes
