"""Tests for tables persisted across runs: upserts, delivery merges, snapshots and change logs."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from buyerscope.operators import history, incremental
from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.incremental import Delivery
from buyerscope.sources import files, stored
from buyerscope.sources.stored import StoredTable
from tests.tables import at, orders, collect_sorted_rows

STATE_SCHEMA = "customer_id string, segment string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"))


def test_missing_table_has_no_batches_and_raises_on_read(table):
    assert not table.exists() and not table.holds(0) and not table.holds("first")
    with pytest.raises(FileNotFoundError):
        table.read()


def test_appending_same_batch_id_overwrites_its_rows(spark, table):
    table.append(spark.range(2), 0)
    table.append(spark.range(10, 15), 1)
    previous_df = table.read()
    table.append(spark.range(10, 11), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (10,)]
    assert previous_df.count() == 7
    assert table.holds(1) and not table.holds(2)


def test_upserts_keep_latest_row_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPSERT_PARTS", 2)
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "batch", lit(batch_id)
        )
        table.upsert(batch_df, batch_id, ["id"])
        assert collect_sorted_rows(table.read()) == [
            (key, min(key, batch_id)) for key in range(batch_id + 2)
        ]
        assert len(table.read().inputFiles()) <= 2
    assert collect_sorted_rows(table.read(only=spark.range(4, 9))) == [(4, 3)]


def test_writer_deletes_only_its_own_obsolete_parts(spark, table, tmp_path):
    StoredTable(spark, table.path).replace(spark.range(1), "an earlier run")
    (previous_run_part,) = tmp_path.glob("table/data/*")
    for batch_id in range(12):
        table.replace(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert (
        collect_sorted_rows(table.read()) == [(11,)]
        and table.version() == 13
        and previous_run_part.exists()
    )
    assert len(list(tmp_path.glob("table/data/*"))) == 2 + stored.GRACE_WRITES
    assert (
        len(list(tmp_path.glob("table/journal/*.json")))
        == 1 + files.MAX_RETAINED_RECORDS
    )


def test_merge_delivery_is_idempotent_and_does_not_round(spark, table):
    first_df = orders(spark, ("A", "2025-12-01", 0.004))
    late_df = orders(spark, ("A", "2025-01-01", 0.004), ("B", "2025-12-31", 3.0))
    failing_df = late_df.withColumn(
        "amount", raise_error("stopped").cast("double")
    ).repartition(2)
    assert incremental.merge_delivery(table, Delivery.of("first", first_df))
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_delivery(table, Delivery.of("late", failing_df))
    assert collect_sorted_rows(table.read(), "customer_id", "frequency") == [("A", 1)]
    assert incremental.merge_delivery(table, Delivery.of("late", late_df))
    assert not incremental.merge_delivery(table, Delivery.of("first", first_df))
    assert collect_sorted_rows(
        incremental.read_stored_features(table, "2026-01-01")
    ) == [
        ("A", at("2025-01-01"), at("2025-12-01"), 31, 2, 0.01, 2),
        ("B", at("2025-12-31"), at("2025-12-31"), 1, 1, 3.0, 1),
    ]


def test_write_snapshots_overwrites_only_requested_dates(spark, tmp_path):
    dates = [date(2025, month, 1) for month in (2, 3, 4)]
    path = str(tmp_path / "snapshots")
    history.write_snapshots(orders(spark, ("A", "2025-01-10", 1.0)), dates, path)
    corrected_df = orders(spark, ("B", "2025-02-10", 2.0))
    snapshots_df = history.write_snapshots(corrected_df, dates[:2], path)
    assert collect_sorted_rows(snapshots_df, "as_of", "customer_id", "rfm_score") == [
        (dates[1], "B", None),
        (dates[2], "A", None),
    ]


def test_merge_segments_applies_and_logs_changes_exactly_once(spark, table, tmp_path):
    change_log = StoredTable(spark, str(tmp_path / "changes"))
    change_date = date(2026, 1, 1)
    table.replace(
        create_local_table(
            spark, [("stays", "x"), ("moves", "x"), ("leaves", "x")], STATE_SCHEMA
        ),
        0,
    )
    new_state_df = create_local_table(
        spark, [("stays", "x"), ("moves", "y"), ("comes", "y")], STATE_SCHEMA
    )
    expected_changes = [
        ("comes", "insert", None, "y"),
        ("leaves", "delete", "x", None),
        ("moves", "update", "x", "y"),
    ]
    assert (
        collect_sorted_rows(
            history.merge_segments(table, change_log, new_state_df, change_date)
        )
        == expected_changes
    )
    assert history.merge_segments(
        table, change_log, new_state_df, change_date
    ).isEmpty()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(new_state_df)
    assert collect_sorted_rows(change_log.read()) == [
        (*change, change_date) for change in expected_changes
    ]
    assert table.version() == 2
