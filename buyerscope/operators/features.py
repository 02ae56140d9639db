"""Recency, frequency and monetary value (RFM) features per customer.

Transactions are first aggregated to *totals*: first and last order time, order count and unrounded
spend. Totals are partially aggregated before the shuffle, so large accounts cause no skew, and
totals from different periods or sources can be merged losslessly.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lead,
    lit,
    when,
)

from buyerscope.functions.money import join_money, round_to_hundredths, split_money
from buyerscope.functions.times import (
    DateTimeLike,
    month_start,
    wall_clock,
    whole_days_between,
)
from buyerscope.operators.cleaning import (
    TRANSACTION_COLUMNS,
    require_columns,
    valid_transactions,
)
from buyerscope.operators.skew import spread_customers
from buyerscope.sources.scratch import materialize

FEATURES = ("recency", "frequency", "monetary")

Period = tuple[date, date]
# Callback that writes a DataFrame once and returns the persisted copy.
Store = Callable[[DataFrame], DataFrame]


def order_totals(condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for order totals, optionally filtered by ``condition``."""
    order_ts = col("order_ts")
    amount = col("amount")
    if condition is not None:
        order_ts = when(condition, order_ts)
        amount = when(condition, amount)
    cents, subcents = split_money(amount)
    return [
        F.min(order_ts).alias("first_order_ts"),
        F.max(order_ts).alias("last_order_ts"),
        count(order_ts).alias("frequency"),
        F.sum(cents).alias("cents"),
        F.sum(subcents).alias("subcents"),
    ]


def merged_totals(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions that merge partial totals, optionally over a window."""
    agg_funcs = {"first_order_ts": F.min, "last_order_ts": F.max}
    agg_funcs |= dict.fromkeys(("frequency", "cents", "subcents"), F.sum)
    return [
        (agg_func(name).over(window) if window else agg_func(name)).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions to totals per customer and ``order_month``."""
    month = month_start(col("order_ts")).alias("order_month")
    return transactions.groupBy("customer_id", month).agg(*order_totals())


def total_spend() -> Column:
    """Return an aggregate expression for the unrounded spend across rows of totals."""
    return join_money(F.sum("cents"), F.sum("subcents"))


def feature_columns(analysis_time: DateTimeLike | Column) -> list[Column]:
    """Derive the RFM columns from a row of totals. Spend is rounded to cents only here."""
    recency = whole_days_between(col("last_order_ts"), wall_clock(analysis_time))
    monetary = round_to_hundredths(join_money(col("cents"), col("subcents")))
    return [recency.alias("recency"), col("frequency"), monetary.alias("monetary")]


def filter_orders_before(transactions: DataFrame, cutoff: DateTimeLike) -> DataFrame:
    """Return the transactions strictly before ``cutoff``, for point-in-time features."""
    return transactions.filter(col("order_ts") < wall_clock(cutoff))


def build_features(
    transactions: DataFrame, analysis_time: DateTimeLike, store: Store | None = None
) -> DataFrame:
    """Build one row of features per customer from valid transactions and persist it for reuse.

    Orders after the analysis time are included and give a negative recency. Features are written
    with ``store``, or to a scratch table by default. Raise ``ValueError`` if the input is empty or
    a customer has no usable order time or amount.
    """
    require_columns(transactions)
    totals = transactions.groupBy("customer_id").agg(*order_totals())
    return build_features_from_totals(totals, analysis_time, store)


def build_features_from_totals(
    totals: DataFrame, analysis_time: DateTimeLike, store: Store | None = None
) -> DataFrame:
    """Build features as in ``build_features``, from one row of totals per customer."""
    observation = Observation()
    complete_count = count_if(
        expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
    )
    features = totals.select("customer_id", *feature_columns(analysis_time))
    features = features.observe(
        observation, count("*").alias("customers"), complete_count.alias("complete")
    )
    features = store(features) if store else materialize(features, "features")
    counts = observation.get
    if not counts.get("customers"):
        raise ValueError("There is no valid transaction to build features from.")
    if counts["complete"] < counts["customers"]:
        raise ValueError(
            "Some customers have null features; clean the transactions first."
        )
    return features


def build_pooled_features(
    sources: Sequence[DataFrame], analysis_time: DateTimeLike
) -> DataFrame:
    """Build features from the union of several transaction tables, validating each separately.

    The ``sources`` column counts the tables in which the customer has a valid row.
    """
    tagged = [
        valid_transactions(source).select(
            *TRANSACTION_COLUMNS, lit(1 << bit).alias("source_bit")
        )
        for bit, source in enumerate(sources)
    ]
    source_count = bit_count(bit_or("source_bit")).cast("long").alias("sources")
    unioned = reduce(DataFrame.union, tagged)
    totals = unioned.groupBy("customer_id").agg(*order_totals(), source_count)
    return totals.select("customer_id", *feature_columns(analysis_time), "sources")


def build_features_by_period(
    transactions: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Build and materialize features for a small number of periods in a single scan.

    A period is the half-open range ``[start, as_of)``, and ``as_of`` is also its analysis time.
    The result has one row per ``as_of`` and customer with an order in the period.
    """
    if not periods or len({as_of for _, as_of in periods}) < len(periods):
        raise ValueError(
            "Give at least one period, and no two that end on the same date."
        )
    order_ts = col("order_ts")
    in_period = {
        end: (order_ts >= wall_clock(start)) & (order_ts < wall_clock(end))
        for start, end in periods
    }
    totals = (
        transactions.filter(reduce(or_, in_period.values()))
        .withColumn(
            "as_of", explode(array(*(when(in_period[end], end) for end in in_period)))
        )
        .filter("as_of IS NOT NULL")
        .groupBy("as_of", "customer_id")
        .agg(*order_totals())
    )
    return _materialize_as_of_features(totals)


def build_features_as_of(transactions: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Build and materialize point-in-time features for the given dates in a single scan.

    The result has one row per ``as_of`` date and customer with an earlier order. Each order is
    aggregated under the first date after it, leaving at most one row per customer and date. Running
    totals over those rows are then forward-filled up to the customer's next row.
    """
    dates = sorted(set(dates))
    when_clauses = (
        f"WHEN order_ts < TIMESTAMP_NTZ '{day}' THEN {i}" for i, day in enumerate(dates)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_no")
    end_index = lead("first_no", 1, len(dates)).over(customer_window).alias("end_no")
    totals = (
        filter_orders_before(transactions, dates[-1])
        .groupBy("customer_id", expr(f"CASE {' '.join(when_clauses)} END AS first_no"))
        .agg(*order_totals())
        .transform(spread_customers)
        .select("customer_id", "first_no", end_index, *merged_totals(customer_window))
        .withColumn("date_no", expr("explode(sequence(first_no, end_no - 1))"))
        .withColumn("as_of", get(lit(dates), "date_no"))
    )
    return _materialize_as_of_features(totals)


def stack_features(features: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to three rows per customer, with ``id_columns``, ``feature`` and ``value``."""
    value_columns = [col(name).cast("double").alias(name) for name in FEATURES]
    return features.select(*id_columns, *value_columns).unpivot(
        list(id_columns), list(FEATURES), "feature", "value"
    )


def _materialize_as_of_features(totals: DataFrame) -> DataFrame:
    features = totals.select("as_of", "customer_id", *feature_columns(col("as_of")))
    return materialize(features, "features")
