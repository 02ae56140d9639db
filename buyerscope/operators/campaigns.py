"""Build campaign recipient lists and measure campaign performance.

The send log has one row per ``contact_id``, possibly with exact duplicates. Contacts are never
joined directly to orders, because that many-to-many join would explode for high-volume accounts.
Instead, each contact is joined to one pre-aggregated row of nearby orders, or contacts and orders
are unioned into one timeline per customer and aggregated over preceding rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    expr,
    floor,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)

from buyerscope.functions.money import split_money
from buyerscope.functions.times import days
from buyerscope.operators.bounded import join_group_aggregates, broadcast_if_small
from buyerscope.operators.features import feature_columns, order_totals, total_spend
from buyerscope.operators.ordered import with_preceding, with_rank
from buyerscope.operators.skew import salted_join
from buyerscope.sources.scratch import ROW_ID, materialize, materialize_with_row_id

RESPONSE_DAYS = 14
REST_DAYS = 30

CONTACT_COLUMNS = ("contact_id", "campaign_id", "customer_id", "holdout", "sent_at")


def filter_valid_contacts(contacts: DataFrame) -> DataFrame:
    """Return send log rows that have a customer id and a send time. Duplicates are kept."""
    return contacts.select(*CONTACT_COLUMNS).dropna(subset=["customer_id", "sent_at"])


def audiences(
    segmented: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    strategies: DataFrame,
    cooldown_days: int = REST_DAYS,
) -> DataFrame:
    """Return each campaign's recipients, with ``priority`` ranked by descending spend.

    A recipient is in the campaign's target segment and market, has opted in, and was sent no
    message in the ``cooldown_days`` before the campaign starts.
    """
    targets = campaigns.selectExpr(
        "campaign_id", "target_segment AS segment", "market AS only_in"
    )
    eligible = (
        segmented.select("customer_id", "segment", "monetary")
        .join(accounts.filter("opt_in").select("customer_id", "market"), "customer_id")
        .join(broadcast_if_small(targets), "segment")
        .filter("only_in IS NULL OR only_in = market")
    )
    cooldown_date = expr(
        f"explode(sequence(starts_on - {int(cooldown_days)}, starts_on)) AS day"
    )
    cooldown_calendar = campaigns.select(
        "campaign_id", "starts_on", cooldown_date
    ).filter("day < starts_on")
    suppressed = (
        contacts.filter("NOT holdout")
        .select("customer_id", col("sent_at").cast("date").alias("day"))
        .join(broadcast_if_small(cooldown_calendar), "day")
        .select("campaign_id", "customer_id")
        .distinct()
    )
    recipients = eligible.join(suppressed, ["campaign_id", "customer_id"], "left_anti")
    columns = ("campaign_id", "customer_id", "segment", "monetary")
    recipients = materialize(recipients.select(*columns), "recipients")
    ranked = with_rank(recipients, [-col("monetary"), "customer_id"], ["campaign_id"])
    ranked = ranked.select(*columns, col("rank").alias("priority"))
    return join_group_aggregates(
        ranked, strategies.select("segment", "strategy"), ["segment"]
    )


def lift(
    campaigns: DataFrame,
    contacts: DataFrame,
    transactions: DataFrame,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Compute each campaign's lift: the treatment conversion rate minus the control rate.

    A contact converts if the customer orders at the send time or less than ``response_days`` later.
    Time is bucketed into periods of that length. A response window spans the end of one period and
    the start of the next, so only that period's last order and the next one's first need checking.
    """
    sent_at = col("sent_at")
    holdout = col("holdout")
    sends = filter_valid_contacts(contacts).withColumn(
        "period", _period_index(sent_at, response_days)
    )
    join_keys = ["customer_id", "period"]
    boundary_orders = _orders_around_period_ends(transactions, response_days)
    outcomes = salted_join(
        sends.distinct(),
        boundary_orders,
        join_keys,
        "left",
        counts=sends.groupBy(*join_keys).count(),
    )
    window_end = sent_at + days(response_days)
    converted = exists(
        array("last", "next"), lambda ts: (ts >= sent_at) & (ts < window_end)
    )
    conditions = {
        "treated": ~holdout,
        "treated_converted": ~holdout & converted,
        "control": holdout,
        "control_converted": holdout & converted,
    }
    counts = outcomes.groupBy("campaign_id").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    treated_rate = try_divide("treated_converted", "treated")
    control_rate = try_divide("control_converted", "control")
    return (
        join_group_aggregates(
            campaigns.select("campaign_id", "target_segment"), counts, ["campaign_id"]
        )
        .fillna(0, list(conditions))
        .withColumn("lift", treated_rate - control_rate)
    )


def last_touch_attribution(
    campaigns: DataFrame,
    contacts: DataFrame,
    transactions: DataFrame,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Compute each campaign's message count, cost, and last-touch orders, buyers and revenue.

    An order is attributed to the customer's latest message sent at the order time or less than
    ``response_days`` before it. Ties go to the highest contact id.
    """
    messages = (
        filter_valid_contacts(contacts.filter("NOT holdout"))
        .distinct()
        .join(
            broadcast_if_small(campaigns.select("campaign_id")),
            "campaign_id",
            "left_semi",
        )
    )
    is_message = isnotnull("contact_id")
    timeline = _union_with_running_totals(
        messages.selectExpr(
            "customer_id", "sent_at AS time", "contact_id", "campaign_id"
        ),
        transactions.selectExpr("customer_id", "order_ts AS time", "amount"),
        maxima={"touch": when(is_message, struct("time", "contact_id", "campaign_id"))},
    )
    campaign_metrics = (
        timeline.filter(
            is_message | (col("time") < col("touch.time") + days(response_days))
        )
        .withColumn("order_ts", when(~is_message, col("time")))
        .groupBy(
            coalesce("campaign_id", "touch.campaign_id").alias("campaign_id"),
            "customer_id",
        )
        .agg(count("contact_id").alias("messages"), *order_totals())
        .groupBy("campaign_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("frequency").alias("order_count"),
            count_if(col("frequency") > 0).alias("buyers"),
            total_spend().alias("revenue"),
        )
    )
    metric_columns = campaign_metrics.columns[1:]
    return (
        join_group_aggregates(campaigns, campaign_metrics, ["campaign_id"])
        .fillna(0, metric_columns)
        .select(
            "campaign_id", *metric_columns, expr("messages * cost_per_contact AS cost")
        )
    )


def features_at_contact(contacts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute point-in-time customer features as of each contact's send time.

    An order is included only once it has been both placed and received.
    """
    cents, subcents = split_money(col("amount"))
    is_order = isnotnull("order_ts")
    sum_exprs = {
        "frequency": is_order.cast("long"),
        "cents": cents,
        "subcents": subcents,
    }
    timeline = _union_with_running_totals(
        filter_valid_contacts(contacts).distinct().withColumnRenamed("sent_at", "time"),
        transactions.selectExpr(
            "customer_id",
            "greatest(order_ts, received_at) AS time",
            "order_ts",
            "amount",
        ),
        sums=sum_exprs,
        maxima={"last_order_ts": col("order_ts")},
    )
    return (
        timeline.filter("contact_id IS NOT NULL")
        .fillna(0, list(sum_exprs))
        .select(
            "contact_id", "campaign_id", "customer_id", *feature_columns(col("time"))
        )
    )


def _period_index(timestamp: Column, period_days: int) -> Column:
    return floor(unix_date(timestamp.cast("date")) / max(period_days, 1))


def _orders_around_period_ends(transactions: DataFrame, period_days: int) -> DataFrame:
    """Return each customer's ``last`` order time per ``period`` and the first in the ``next``."""
    order_ts = col("order_ts")
    order_period = _period_index(order_ts, period_days)
    periods = posexplode(array(order_period, order_period - 1)).alias("lag", "period")
    return (
        transactions.select("customer_id", "order_ts", periods)
        .groupBy("customer_id", "period")
        .agg(
            F.max(when(col("lag") == 0, order_ts)).alias("last"),
            F.min(when(col("lag") == 1, order_ts)).alias("next"),
        )
    )


def _union_with_running_totals(
    first: DataFrame, second: DataFrame, **aggregates: dict[str, Column]
) -> DataFrame:
    """Union two DataFrames and add running aggregates per customer, ordered by ``time``.

    On ties, rows from ``first`` precede rows from ``second``.
    """
    tagged = [
        df.withColumn("side", lit(index)) for index, df in enumerate((first, second))
    ]
    timeline = materialize_with_row_id(
        tagged[0].unionByName(tagged[1], True), "timeline"
    )
    return with_preceding(
        timeline, ["time", "side", ROW_ID], ["customer_id"], **aggregates
    )
