"""Tests that sliced ranks and running totals match window functions regardless of group skew."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    median,
    spark_partition_id,
    struct,
    when,
)

from buyerscope.operators import ordered, selection
from buyerscope.operators.bounded import create_local_table
from tests.tables import assert_same_rows, collect_sorted_rows

SCHEMA = "id long, team string, value double, time timestamp_ntz, points long"
SORT_KEYS = [["value", "id"], ["time", "team", "id"]]


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a hot key with a third of the rows, a null key, many tiny groups, many ties."""
    rng = random.Random(3)
    records = [
        (
            row_id,
            rng.choice(
                ["big", rng.choice([None, "", 'ä"']), f"small {rng.randrange(400)}"]
            ),
            rng.choice([1.0, 1.0, None, -0.0, 0.0, float("inf"), rng.gauss(0, 1e9)]),
            datetime(2025, 9, 7) + timedelta(microseconds=rng.randrange(2000)),
            rng.choice([None, 1, 5]),
        )
        for row_id in range(3000)
    ]
    return create_local_table(spark, records, SCHEMA)


@pytest.mark.parametrize("order", SORT_KEYS)
@pytest.mark.parametrize("groups", [[], ["team"]])
def test_rank_matches_row_number(rows, order, groups):
    window = Window.partitionBy(*groups)
    expected_df = rows.select("id", F.row_number().over(window.orderBy(*order)))
    ranked_df = ordered.with_rank(rows, order, groups)
    assert ranked_df.columns == [*rows.columns, "rank"]
    assert collect_sorted_rows(ranked_df, "id", "rank") == collect_sorted_rows(
        expected_df
    )


def test_rank_with_more_slices_than_sampled_rows(rows, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 1)
    ranked_df = ordered.with_rank(rows, [-col("id")])
    assert collect_sorted_rows(ranked_df, "id", "rank") == [
        (row_id, 3000 - row_id) for row_id in range(3000)
    ]


@pytest.mark.parametrize("size", [0, 1, 2])
def test_rank_handles_empty_and_tiny_inputs(spark, size):
    ranked_df = ordered.with_rank(spark.range(size), ["id"])
    assert collect_sorted_rows(ranked_df) == [
        (row_id, row_id + 1) for row_id in range(size)
    ]


@pytest.mark.parametrize(
    "rows_per_task", [10_000, 10], ids=["small bins", "large bins"]
)
@pytest.mark.parametrize("groups", [[], ["team"]])
def test_order_statistics(rows, groups, rows_per_task, monkeypatch):
    def get_target_ranks(group_size):
        return [lit(1), ceil(group_size / 3), group_size]

    monkeypatch.setattr(selection, "MAX_ROWS_PER_TASK", rows_per_task)
    window = Window.partitionBy(*groups)
    row_number = F.row_number().over(window.orderBy("value", "id"))
    expected = [
        (row_id, rank, group_size)
        for row_id, rank, group_size in rows.select(
            "id", row_number, count("*").over(window)
        ).collect()
        for target_rank in (1, -(-group_size // 3), group_size)
        if rank == target_rank
    ]
    result = selection.compute_order_statistics(
        rows, "value", ["id"], groups, get_target_ranks
    )
    assert collect_sorted_rows(result, "id", "rank", "group_size") == sorted(expected)


@pytest.mark.parametrize(
    "rows_per_task", [10_000, 10], ids=["small bins", "large bins"]
)
def test_medians(rows, rows_per_task, monkeypatch):
    monkeypatch.setattr(selection, "MAX_ROWS_PER_TASK", rows_per_task)
    filtered_df = rows.filter("value < 2")
    expected_df = filtered_df.groupBy("team").agg(median("value"))
    assert_same_rows(
        selection.compute_medians(filtered_df, "value", ["team"]).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("order", SORT_KEYS)
def test_preceding_sums_and_maxima(rows, order):
    preceding_window = (
        Window.partitionBy("team")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_column = when(col("id") % 500 == 0, struct("time", "id"))
    expected_df = rows.select(
        "id",
        F.sum("points").over(preceding_window),
        F.max(sparse_column).over(preceding_window),
    )
    result = ordered.with_preceding(
        rows,
        order,
        ["team"],
        sums={"total": col("points")},
        maxima={"latest": sparse_column},
    )
    assert collect_sorted_rows(result, "id", "total", "latest") == collect_sorted_rows(
        expected_df
    )


def test_top_n_per_group(rows):
    ranked_df = ordered.with_rank(rows, SORT_KEYS[0], ["team"]).filter("rank <= 5")
    top_df = ordered.top_n_per_group(rows, SORT_KEYS[0], ["team"], 5)
    assert collect_sorted_rows(top_df, "id", "place") == collect_sorted_rows(
        ranked_df, "id", "rank"
    )


def test_single_group_of_tied_values_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    tied_df = session.range(100_000).selectExpr(
        "id", "id div 1000000 AS team", "1 AS value"
    )
    ranked_df = ordered.with_rank(tied_df, ["value", "id"], ["team"])
    partition_sizes = (
        ranked_df.groupBy(spark_partition_id()).agg(count_if(col("rank") > 0)).collect()
    )
    assert max(size for _, size in partition_sizes) < 30_000
