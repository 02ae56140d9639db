"""Enrich customers with account attributes."""

from pyspark.sql import DataFrame

UNKNOWN = "unknown"


def join_accounts(
    customers: DataFrame, accounts: DataFrame, *columns: str
) -> DataFrame:
    """Left-join account columns, filling null or unmatched string values with 'unknown'.

    Both sides have one row per customer, so the join cannot be skewed.
    """
    joined = customers.join(
        accounts.select("customer_id", *columns), "customer_id", "left"
    )
    return joined.fillna(UNKNOWN, list(columns))
