"""Tests that salted joins match unsalted joins and produce balanced partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from buyerscope.operators import skew
from buyerscope.operators.bounded import create_local_table
from tests.tables import collect_sorted_rows

ROW_COUNT = 9_000


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_session.conf.set("spark.sql.adaptive.enabled", False)
    shuffle_session.conf.set("spark.sql.shuffle.partitions", 16)
    return shuffle_session


@pytest.fixture
def rows(session):
    """Return a skewed DataFrame: a third of the rows have key 0 and the rest share 200 keys."""
    return session.range(ROW_COUNT).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 300) AS key"
    )


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_salted_join_spreads_hot_key_across_partitions(rows):
    lookup_df = rows.groupBy("key").agg(F.min("id").alias("first"))
    assert max_partition_size(rows.join(lookup_df, "key")) >= ROW_COUNT / 3
    assert (
        max_partition_size(skew.salted_join(rows, lookup_df, ["key"], rows_per_salt=50))
        < ROW_COUNT / 8
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_for_null_duplicate_and_unmatched_keys(
    session, how
):
    left_rows = [(key, n % 4) for key in ("a", "b", "lone", None) for n in range(6)] + [
        ("rare", 0)
    ]
    left_df = create_local_table(session, left_rows, "key string, `dotted.name` long")
    right_rows = [("a", 1), ("a", 2), ("b", 3), ("rare", 4), ("other", 5), (None, 6)]
    right_df = create_local_table(session, right_rows, "key string, value long")
    salted_df = skew.salted_join(left_df, right_df, ["key"], how, rows_per_salt=2)
    unsalted_df = left_df.join(right_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert collect_sorted_rows(salted_df.toDF(*"abc")) == collect_sorted_rows(
        unsalted_df.toDF(*"abc")
    )


def test_salted_join_preserves_rows_when_hot_keys_exceed_limit(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", 3)
    key_counts_df = rows.groupBy("key").count()
    salted_df = skew.salted_join(
        rows, key_counts_df, ["key"], counts=key_counts_df, rows_per_salt=10
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        rows.join(key_counts_df, "key")
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="inner and left"):
        skew.salted_join(rows, rows, ["key"], "full")
