"""Incrementally join a stream of campaign contacts to a stream of subsequent purchases."""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import join

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, isnotnull, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from buyerscope.functions.times import day_block, days, wall_clock
from buyerscope.operators.bounded import compute_once
from buyerscope.operators.campaigns import (
    CONTACT_COLUMNS,
    RESPONSE_DAYS,
    filter_valid_contacts,
)
from buyerscope.operators.cleaning import TRANSACTION_COLUMNS, valid_transactions
from buyerscope.operators.skew import salted_join
from buyerscope.sources.stored import StoredTable
from buyerscope.streaming.batches import cached, deduplicate_stream

PURCHASES_PER_SALT = 10_000
# Sample one in this many purchases to detect skewed keys. This affects task balance, not results.
SPOTTING_STEP = 100

# Block numbers are persisted with the rows, so the block length is not configurable.
_BLOCK_DAYS = 28
_KEY = ("customer_id", "block")


def build_conversion_job(
    contacts: DataFrame,
    purchases: DataFrame,
    table: StoredTable,
    response_days: int = RESPONSE_DAYS,
) -> DataStreamWriter:
    """Build a job that appends each contact-purchase pair in the response window exactly once.

    Either side can arrive arbitrarily late, so all rows must be retained. The state store holds
    only the IDs. Full rows are written once to the ``arrivals`` subdirectory of ``table``, where
    they can be joined in bulk. Each pair is emitted by the batch in which its later row arrives.
    """
    valid_purchases = valid_transactions(purchases).select(
        "purchase_id", *TRANSACTION_COLUMNS
    )
    unique_purchases = deduplicate_stream(
        valid_purchases, "purchase_id"
    ).withColumnRenamed("customer_id", "buyer_id")
    events = (
        deduplicate_stream(filter_valid_contacts(contacts), "contact_id")
        .withColumn("sent_block", day_block(col("sent_at"), _BLOCK_DAYS))
        .unionByName(unique_purchases, allowMissingColumns=True)
        .withColumn("order_block", day_block(col("order_ts"), _BLOCK_DAYS))
    )
    arrivals = StoredTable(table.spark, join(table.path, "arrivals"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_range = Observation()
        tagged_df = batch_df.withColumn("batch_no", lit(batch_id).cast("long"))
        arrivals.append(
            tagged_df.observe(time_range, *_time_range_aggregates()), batch_id
        )
        with _find_new_matches(
            arrivals.read(), batch_id, time_range.get, response_days
        ) as matches:
            table.append(matches, batch_id)

    return events.writeStream.foreachBatch(process_batch)


def _time_range_aggregates() -> list[Column]:
    """Return min and max timestamp aggregates per feed, cast to strings to support any year."""
    bounds = {
        "first_sent": F.min("sent_at"),
        "last_sent": F.max("sent_at"),
        "first_order": F.min("order_ts"),
        "last_order": F.max("order_ts"),
    }
    return [bound.cast("string").alias(name) for name, bound in bounds.items()]


@contextmanager
def _find_new_matches(
    arrivals: DataFrame, number: int, span: dict[str, str | None], response_days: int
) -> Iterator[DataFrame]:
    """Join a batch's contacts to all purchases so far, and its purchases to earlier contacts.

    Rows that cannot match the other side's time range are filtered out before the shuffle, so most
    purchases take part in only one of the two joins. Earlier batches are scanned once, and their
    candidate rows stay cached until the context exits.
    """
    bounds = {name: wall_clock(lit(value)) for name, value in span.items()}
    batch_no = col("batch_no")
    window = days(response_days)
    purchase_in_range = _in_time_range(
        "order_ts", "order_block", bounds["first_sent"], bounds["last_sent"] + window
    )
    contact_in_range = _in_time_range(
        "sent_at", "sent_block", bounds["first_order"] - window, bounds["last_order"]
    )
    batch_df = arrivals.filter(batch_no == number)
    if number == 0:
        yield _join_contacts_to_purchases(
            batch_df,
            batch_df.filter(purchase_in_range),
            _find_skewed_blocks(batch_df),
            response_days,
        )
        return
    candidates = arrivals.filter(
        (batch_no < number) & (purchase_in_range | contact_in_range)
    )
    with cached(candidates, eager=False) as prior_df:
        prior_contacts = prior_df.filter(contact_in_range)
        combined_df = batch_df.union(prior_df)
        # Unlike an aggregation, a top-1 query avoids a shuffle. It also materializes the cache.
        latest = (
            prior_contacts.orderBy(desc("sent_at"))
            .select(col("sent_at").cast("string"))
            .first()
        )
        last_sent = wall_clock(lit(latest.sent_at if latest else None))
        new_purchases = batch_df.filter(col("order_ts") < last_sent + window)
        counts = _find_skewed_blocks(combined_df)
        matches = _join_contacts_to_purchases(
            batch_df, combined_df.filter(purchase_in_range), counts, response_days
        )
        yield matches.union(
            _join_contacts_to_purchases(
                prior_contacts, new_purchases, counts, response_days
            )
        )


def _in_time_range(
    time_col: str, block_col: str, first: Column, last: Column
) -> Column:
    """Build an inclusive time range filter. The block predicate enables file skipping."""
    block_range = day_block(first, _BLOCK_DAYS), day_block(last, _BLOCK_DAYS)
    return col(block_col).between(*block_range) & col(time_col).between(first, last)


def _select_purchases(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(isnotnull("order_block")).selectExpr(
        "purchase_id",
        "buyer_id AS customer_id",
        "order_ts",
        "amount",
        "order_block AS block",
    )


def _find_skewed_blocks(arrivals: DataFrame) -> DataFrame:
    """Return the (customer, block) keys that need salting, with an estimated purchase ``count``."""
    grouped_sample = (
        _select_purchases(arrivals)
        .select(*_KEY)
        .sample(1 / SPOTTING_STEP, seed=0)
        .groupBy(*_KEY)
    )
    counts = grouped_sample.agg((count("*") * SPOTTING_STEP).alias("count"))
    return compute_once(counts.filter(col("count") > PURCHASES_PER_SALT))


def _join_contacts_to_purchases(
    contacts: DataFrame, purchases: DataFrame, counts: DataFrame, response_days: int
) -> DataFrame:
    """Join the contact rows in one set of arrivals to the purchase rows in another.

    The join key is (customer, time block), so a purchase is only compared with contacts close to it
    in time. Skewed keys are salted to spread their purchases across tasks.
    """
    sent_at = col("sent_at")
    order_ts = col("order_ts")
    purchase_rows = _select_purchases(purchases)
    window_end = sent_at + days(response_days)
    blocks = sequence("sent_block", day_block(window_end, _BLOCK_DAYS))
    contact_blocks = contacts.select(*CONTACT_COLUMNS, explode(blocks).alias("block"))
    return (
        salted_join(
            purchase_rows,
            contact_blocks,
            _KEY,
            counts=counts,
            rows_per_salt=PURCHASES_PER_SALT,
        )
        .filter((order_ts >= sent_at) & (order_ts < window_end))
        .select("contact_id", "purchase_id", *CONTACT_COLUMNS[1:], "order_ts", "amount")
    )
