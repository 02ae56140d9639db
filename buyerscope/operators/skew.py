"""Utilities for detecting and mitigating data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from buyerscope.operators.bounded import create_local_table

# An account is skewed if its row count exceeds this share of all rows, clamped to [floor, cap].
BUSY_SHARE = 1 / 64
BUSY_FLOOR = 10_000
BUSY_CAP = 1_000_000
SAMPLED_ROWS_AT_LIMIT = 100

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 50_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Return ``rows.join(lookup, on, how)``, salting hot keys to distribute them across tasks.

    Adaptive query execution (AQE) cannot split a skewed join whose other side comes directly from
    an aggregate. Instead, each key gets one salt value per ``rows_per_salt`` rows, each row is
    assigned a salt by hashing all its columns, and the key's lookup rows are replicated per salt.
    Only the ``MAX_SALTED_KEYS`` most frequent keys are collected and broadcast. Any other key has
    less than ``1 / MAX_SALTED_KEYS`` of the rows and is not split.

    Pass precomputed ``counts`` (the join key and its ``count`` in ``rows``) to avoid an extra scan.
    Inaccurate counts affect only task balance, never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError("Only inner and left joins can repeat their lookup rows.")
    limit = rows_per_salt or ROWS_PER_SALT
    counts = (rows.groupBy(*on).count() if counts is None else counts).select(
        *on, "count"
    )
    hot_keys = (
        counts.filter(col("count") > limit).orderBy(desc("count")).take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    salts_per_key = [(*key, math.ceil(count / limit)) for *key, count in hot_keys]
    schema = f"{counts.drop('count').schema.toDDL()}, _salts long"
    salt_counts = broadcast(
        create_local_table(rows.sparkSession, salts_per_key, schema)
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(salt_counts, list(on), "left").fillna(1, ["_salts"])

    salted = add_salt_count(rows).selectExpr("*", "pmod(xxhash64(*), _salts) AS _salt")
    replicated = add_salt_count(lookup).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def find_skewed_accounts(rows: DataFrame) -> DataFrame:
    """Return each skewed account's ``customer_id`` and its ``count`` in a sample of the rows.

    Callers use this only to choose an execution strategy; it never affects their results.
    """
    threshold = min(max(rows.count() * BUSY_SHARE, BUSY_FLOOR), BUSY_CAP)
    fraction = min(SAMPLED_ROWS_AT_LIMIT / threshold, 1.0)
    grouped = (
        rows.select("customer_id")
        .dropna()
        .sample(fraction, seed=0)
        .groupBy("customer_id")
    )
    return grouped.count().filter(col("count") > threshold * fraction)


def spread_customers(rows: DataFrame) -> DataFrame:
    """Repartition by customer across all shuffle partitions before a step that fans out rows.

    AQE would coalesce partitions based on the small input size, leaving too few tasks.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, "customer_id")
