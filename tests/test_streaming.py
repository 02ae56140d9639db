"""Streaming jobs across micro-batches: late data, out-of-order arrival, and failure recovery."""

import re
from contextlib import nullcontext
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from pytest import approx

from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.centres import COORDINATES, Centres
from buyerscope.operators.scaling import Scaler
from buyerscope.operators.skew import salted_join
from buyerscope.plans import streams, streams_sql
from buyerscope.plans.launcher import all_jobs
from buyerscope.sources.stored import StoredTable
from buyerscope.streaming import conversions, replay, transactions
from buyerscope.streaming.batches import cached, deduplicate_stream
from buyerscope.streaming.centres import build_centre_update_job
from buyerscope.streaming.conversions import build_conversion_job
from buyerscope.streaming.customers import build_feature_job
from buyerscope.streaming.lapses import get_lapse_alerts, build_lapse_job
from buyerscope.streaming.replay import Feed, catch_up
from buyerscope.streaming.revenue import (
    build_daily_revenue_job,
    partitioned_segments,
    build_segment_activity_job,
)
from buyerscope.streaming.transactions import build_cleaning_job
from tests.brute_force import personas, load_web_customers
from tests.tables import (
    RAW_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    at,
    orders,
    collect_sorted_rows,
    spark_to_pandas,
)

PURCHASE_SCHEMA = (
    "purchase_id long, customer_id string, order_ts timestamp_ntz, amount double,"
    " sales_channel string, received_at timestamp_ntz"
)
CONTACT_SCHEMA = "contact_id long, campaign_id long, customer_id string, sent_at timestamp_ntz, holdout boolean"
IDENTITY_SCALER = Scaler(means=(0, 0, 0), deviations=(1, 1, 1), customers=1)


def deliver(rows: DataFrame, inbox: Path) -> DataFrame:
    """Append rows to the inbox directory and return a streaming DataFrame that reads it."""
    rows.coalesce(1).write.parquet(str(inbox), mode="append")
    return rows.sparkSession.readStream.schema(rows.schema).parquet(str(inbox))


def purchases(spark, *rows: tuple) -> DataFrame:
    records = [
        (purchase_id, customer_id, at(ts), 10.0, None, at(ts))
        for purchase_id, customer_id, ts in rows
    ]
    return create_local_table(spark, records, PURCHASE_SCHEMA)


class CrashingTable(StoredTable):
    """A table that raises after a write, before the batch is committed to the checkpoint."""

    def _commit(self, *args, **kwargs):
        super()._commit(*args, **kwargs)
        raise OSError("lost the machine")


class PlanPrintingTable(StoredTable):
    """A table that prints the physical plan of each write."""

    def _commit(self, rows, *args, **kwargs):
        rows.explain()
        return super()._commit(rows, *args, **kwargs)


def create_loyal_segments(spark) -> DataFrame:
    return create_local_table(
        spark, [("A", "Loyal Customers")], "customer_id string, segment string"
    )


def build_contacts_from_orders(orders_df: DataFrame) -> DataFrame:
    id_exprs = "purchase_id AS contact_id", "7L AS campaign_id", "customer_id"
    return orders_df.selectExpr(*id_exprs, "order_ts AS sent_at", "false AS holdout")


JOBS = {
    "cleaning": lambda stream, table, aux_table: build_cleaning_job(
        stream, table, aux_table
    ),
    "features": lambda stream, table, aux_table: build_feature_job(
        stream, table, "2026-01-01"
    ),
    "daily revenue": lambda stream, table, aux_table: build_daily_revenue_job(
        stream, table
    ),
    "activity": lambda stream, table, aux_table: build_segment_activity_job(
        stream, create_loyal_segments(table.spark), table
    ),
    "lapses": lambda stream, table, aux_table: build_lapse_job(stream, table),
    "centres": lambda stream, table, aux_table: build_centre_update_job(
        stream, Centres.numbered(np.eye(3)), IDENTITY_SCALER, aux_table, table
    ),
    "customers of centres": lambda stream, table, aux_table: build_centre_update_job(
        stream, Centres.numbered(np.eye(3)), IDENTITY_SCALER, table, aux_table
    ),
    "conversions": lambda stream, table, aux_table: build_conversion_job(
        build_contacts_from_orders(stream), stream, table
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_batch_retry_is_idempotent(spark, tmp_path, job):
    first_batch = purchases(spark, (1, "A", "2025-01-01"), (2, "B", "2025-01-05"))
    second_batch = purchases(spark, (3, "A", "2025-06-01"), (4, "C", "2025-01-05"))
    results = []
    for run_dir in (tmp_path / "smooth", tmp_path / "crashing"):
        table, aux_table = (
            StoredTable(spark, str(run_dir / name)) for name in ("table", "other")
        )
        checkpoint = str(run_dir / "checkpoint")
        catch_up(
            job(deliver(first_batch, run_dir / "inbox"), table, aux_table), checkpoint
        )
        stream = deliver(second_batch, run_dir / "inbox")
        if run_dir.name == "crashing":
            with pytest.raises(StreamingQueryException, match="lost the machine"):
                catch_up(
                    job(stream, CrashingTable(spark, table.path), aux_table), checkpoint
                )
        catch_up(job(stream, table, aux_table), checkpoint)
        results.append(collect_sorted_rows(table.read()))
    assert results[0] and results[0] == results[1]


def test_batch_without_valid_rows_only_populates_quarantine(spark, tmp_path):
    clean, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("clean", "bad")
    )
    stream = deliver(
        create_local_table(spark, [("A", "soon", "5")], RAW_SCHEMA), tmp_path / "inbox"
    )
    catch_up(
        build_cleaning_job(stream, clean, quarantine), str(tmp_path / "checkpoint")
    )
    assert clean.read().isEmpty()
    assert collect_sorted_rows(quarantine.read()) == [("A", "soon", "5", "bad_time")]


def test_cleaning_reads_batch_once_and_runs_two_spark_jobs(spark, tmp_path):
    clean, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("clean", "bad")
    )
    rows = [("A", "2025-01-01", "5"), ("A", "soon", "5")]
    stream = deliver(create_local_table(spark, rows, RAW_SCHEMA), tmp_path / "inbox")
    job = build_cleaning_job(stream, clean, quarantine).trigger(availableNow=True)
    query = job.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 2


def test_cleaning_caches_raw_values_only_for_rejected_rows(
    spark, tmp_path, monkeypatch
):
    cached_rows = []

    def cached_spy(batch_df: DataFrame, **kwargs):
        cached_rows.extend(
            collect_sorted_rows(batch_df, "customer_id", "order_ts", "amount")
        )
        return cached(batch_df, **kwargs)

    monkeypatch.setattr(transactions, "cached", cached_spy)
    clean, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("clean", "bad")
    )
    raw_df = create_local_table(
        spark, [("A", "2025-01-01", "5"), ("B", "soon", "5")], RAW_SCHEMA
    )
    job = build_cleaning_job(deliver(raw_df, tmp_path / "inbox"), clean, quarantine)
    catch_up(job, str(tmp_path / "checkpoint"))
    assert cached_rows == [("A", None, None), ("B", "soon", "5")]


def test_cleaning_handles_null_duplicate_and_malformed_rows(spark, tmp_path):
    clean, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("clean", "bad")
    )
    rejected = {
        (None, None, None): "missing_id,bad_time,bad_amount",
        (None, "2025-01-01", " 5 "): "missing_id",
        ("A", "", "1e999"): "bad_time,bad_amount",
        ("A", "2025-01-01T10:00:00Z", "-0.50"): "not_positive",
    }
    for rows in ([], [("", " 2025-01-01", "5."), *rejected] * 2):
        stream = deliver(
            create_local_table(spark, rows, RAW_SCHEMA), tmp_path / "inbox"
        )
        catch_up(
            build_cleaning_job(stream, clean, quarantine), str(tmp_path / "checkpoint")
        )
    assert collect_sorted_rows(clean.read()) == [("", at("2025-01-01"), 5.0)] * 2
    expected = [(*row, reasons) for row, reasons in rejected.items()] * 2
    assert_same_rows(quarantine.read().collect(), expected)


def test_lapse_alerts_are_raised_closed_and_retracted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "lapses"))

    def process_order(order_ts: str, now: str) -> list[tuple]:
        stream = deliver(orders(spark, ("A", order_ts, 1.0)), tmp_path / "inbox")
        catch_up(build_lapse_job(stream, table), str(tmp_path / "checkpoint"))
        return collect_sorted_rows(
            get_lapse_alerts(table, now), "lapsed_at", "returned_at"
        )

    assert process_order("2025-01-01", now="2025-04-01") == []
    assert collect_sorted_rows(get_lapse_alerts(table, "2025-04-02")) == [
        ("A", at("2025-01-01"), at("2025-04-01"), None)
    ]
    assert process_order("2025-05-01", now="2025-06-01") == [
        (at("2025-04-01"), at("2025-05-01"))
    ]
    assert process_order("2025-04-01", now="2025-06-01") == []


@pytest.mark.parametrize("disorder", [None, timedelta(days=1)])
def test_daily_revenue_ignores_late_duplicates(spark, tmp_path, disorder):
    table = StoredTable(spark, str(tmp_path / "daily"))
    old = (1, "A", "2025-01-01")
    new = (2, "A", "2025-06-01 20:00")
    late = (3, "A", "2025-06-01")
    for batch in ([old, old, new], [late], [old, new]):
        stream = deliver(purchases(spark, *batch), tmp_path / "inbox")
        catch_up(
            build_daily_revenue_job(stream, table, disorder=disorder),
            str(tmp_path / "checkpoint"),
        )
    assert collect_sorted_rows(table.read(), "order_count", "revenue") == [
        (1, 10.0),
        (2, 20.0),
    ]


def test_activity_backfill_shuffles_each_batch_but_not_segments(
    spark, tiny, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(streams, "StoredTable", PlanPrintingTable)
    streams.stream_segment_activity(session, tiny)
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == replay.DELIVERIES
    for plan in plans:
        assert plan.count("Join ") == 1 and plan.count("Scan ExistingRDD") == 1
        assert (
            len(re.findall(r"hashpartitioning\(customer_id#\d+, \d+\), ENSURE", plan))
            == 1
        )


@pytest.mark.parametrize("partitioned", [False, True])
def test_activity_handles_null_duplicate_and_unmatched_customers(
    spark, tmp_path, partitioned
):
    table = StoredTable(spark, str(tmp_path / "windows"))
    labels = [
        ("A", "x"),
        ("twice", "y"),
        ("twice", "z"),
        ("blank", None),
        (None, "x"),
        ("", "x"),
    ]
    segments_df = create_local_table(
        spark, labels, "customer_id string, segment string"
    )
    amounts = {"A": "1", "": "2", "twice": "4", "blank": "8", "a": "16", None: "32"}
    rows = [
        ("A", None, "5"),
        *(
            (customer_id, "2025-01-07", amount)
            for customer_id, amount in amounts.items()
        ),
    ]
    with (partitioned_segments if partitioned else nullcontext)(
        segments_df
    ) as lookup_df:
        for batch in ([], rows * 2, rows):
            stream = deliver(
                create_local_table(spark, batch, RAW_SCHEMA), tmp_path / "inbox"
            )
            job = build_segment_activity_job(
                stream, lookup_df, table, partitioned=partitioned
            )
            catch_up(job, str(tmp_path / "checkpoint"))
    assert not lookup_df.is_cached
    weekly_metrics = [
        ("Unsegmented", 6, 72, 16),
        ("x", 6, 9, 2),
        ("y", 3, 12, 4),
        ("z", 3, 12, 4),
    ]
    expected = [
        (date(2025, 1, day), *metrics)
        for day in range(1, 8)
        for metrics in weekly_metrics
    ]
    assert collect_sorted_rows(table.read()) == expected


def test_conversions_match_in_either_arrival_order(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "matches"))
    sent_at = at("2025-03-01")
    busy_purchases = [(day, "busy", f"2025-03-{day:02d}") for day in range(1, 17)]
    contact_a = (1, 7, "A", sent_at, False)
    contact_busy = (2, 7, "busy", sent_at, True)
    batches = [
        ([contact_a], busy_purchases),
        ([contact_a, contact_busy], [(99, "A", "2025-03-14"), busy_purchases[0]]),
    ]
    for contact_rows, purchase_rows in batches:
        contact_stream = deliver(
            create_local_table(spark, contact_rows, CONTACT_SCHEMA),
            tmp_path / "contacts",
        )
        purchase_stream = deliver(
            purchases(spark, *purchase_rows), tmp_path / "purchases"
        )
        job = build_conversion_job(contact_stream, purchase_stream, table)
        catch_up(job, str(tmp_path / "checkpoint"))
    expected = [(1, 99), *((2, purchase_id) for purchase_id in range(1, 15))]
    assert collect_sorted_rows(table.read(), "contact_id", "purchase_id") == expected


def test_conversions_match_when_key_becomes_skewed_between_runs(spark, tmp_path):
    session = spark.newSession()
    table = StoredTable(session, str(tmp_path / "matches"))
    single_contact_df = create_local_table(
        session, [(1, 7, "A", at("2025-03-01"), False)], CONTACT_SCHEMA
    )
    skewed_df = purchases(
        session, *((purchase_id, "A", "2025-03-02") for purchase_id in range(12_000))
    )
    for contacts_df, purchases_df in (
        (single_contact_df, skewed_df.limit(0)),
        (single_contact_df.limit(0), skewed_df),
    ):
        sources = deliver(contacts_df, tmp_path / "contacts"), deliver(
            purchases_df, tmp_path / "purchases"
        )
        catch_up(build_conversion_job(*sources, table), str(tmp_path / "checkpoint"))
    assert table.read().count() == 12_000
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))


def test_conversions_store_each_row_once_and_match_very_late_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(conversions, "PURCHASES_PER_SALT", 5)
    monkeypatch.setattr(conversions, "SPOTTING_STEP", 1)
    table = StoredTable(spark, str(tmp_path / "matches"))
    early_days, late_days = range(40), range(900, 940)
    ts_by_day = {
        day: at("2022-01-01") + timedelta(day) for day in (*early_days, *late_days)
    }
    for contact_days, purchase_days in (
        (early_days, late_days),
        (ts_by_day, ts_by_day),
    ):
        contacts_df = create_local_table(
            spark,
            [(n, 7, "A", ts_by_day[n], False) for n in contact_days],
            CONTACT_SCHEMA,
        )
        purchases_df = purchases(
            spark, *((n, "A", str(ts_by_day[n])) for n in purchase_days)
        )
        sources = deliver(contacts_df, tmp_path / "contacts"), deliver(
            purchases_df, tmp_path / "purchases"
        )
        catch_up(build_conversion_job(*sources, table), str(tmp_path / "checkpoint"))
    expected = [
        (sent_day, order_day)
        for sent_day in ts_by_day
        for order_day in ts_by_day
        if 0 <= order_day - sent_day < 14
    ]
    assert_same_rows(
        collect_sorted_rows(table.read(), "contact_id", "purchase_id"), expected
    )
    assert not list(tmp_path.glob("checkpoint/state/*/*/*keyWithIndexToValue"))
    assert StoredTable(spark, f"{table.path}/arrivals").read().count() == 2 * len(
        ts_by_day
    )


def test_conversions_pass_only_candidate_purchases_to_each_join(
    spark, tmp_path, monkeypatch
):
    join_inputs = []

    def salted_join_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        join_inputs.append(collect_sorted_rows(df, "purchase_id"))
        return salted_join(df, *args, **kwargs)

    monkeypatch.setattr(conversions, "salted_join", salted_join_spy)
    table = StoredTable(spark, str(tmp_path / "matches"))
    for day, purchase_days in ((1, [2]), (20, [3, 21])):
        contacts_df = create_local_table(
            spark, [(day, 7, "A", at(f"2025-03-{day:02d}"), False)], CONTACT_SCHEMA
        )
        purchases_df = purchases(
            spark, *((n, "A", f"2025-03-{n:02d}") for n in purchase_days)
        )
        sources = deliver(contacts_df, tmp_path / "contacts"), deliver(
            purchases_df, tmp_path / "purchases"
        )
        catch_up(build_conversion_job(*sources, table), str(tmp_path / "checkpoint"))
    assert join_inputs == [[(2,)], [(21,)], [(3,)]]
    assert collect_sorted_rows(table.read(), "contact_id", "purchase_id") == [
        (1, 2),
        (1, 3),
        (20, 21),
    ]


def test_conversions_scan_earlier_batches_once(spark, tmp_path, monkeypatch):
    history_rows_scanned = spark.sparkContext.accumulator(0)

    @udf("boolean", useArrow=False)
    def count_history_row(batch_no: int) -> bool:
        history_rows_scanned.add(int(batch_no == 0))
        return True

    class CountingTable(StoredTable):
        def read(self) -> DataFrame:
            return super().read().where(count_history_row("batch_no"))

    table = StoredTable(spark, str(tmp_path / "matches"))
    for day in (1, 2):
        contacts_df = create_local_table(
            spark, [(day, 7, "A", at(f"2025-03-0{day}"), False)], CONTACT_SCHEMA
        )
        purchases_df = purchases(spark, (day, "A", "2025-03-05"))
        sources = deliver(contacts_df, tmp_path / "contacts"), deliver(
            purchases_df, tmp_path / "purchases"
        )
        catch_up(build_conversion_job(*sources, table), str(tmp_path / "checkpoint"))
        monkeypatch.setattr(conversions, "StoredTable", CountingTable)
    assert history_rows_scanned.value == 2
    assert collect_sorted_rows(table.read(), "contact_id", "purchase_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_conversions_cache_only_history_within_join_window(
    spark, tmp_path, monkeypatch
):
    cached_ids, cached_dfs = [], []

    def cached_spy(rows: DataFrame, **kwargs):
        cached_ids.append({row.contact_id or row.purchase_id for row in rows.collect()})
        cached_dfs.append(rows)
        return cached(rows, **kwargs)

    monkeypatch.setattr(conversions, "cached", cached_spy)
    table = StoredTable(spark, str(tmp_path / "matches"))
    old, recent = "2024-01-01", "2025-03-02"
    batches = [
        (
            [
                (1, "A", at(old)),
                (2, "A", at(recent)),
                (3, None, at(recent)),
                (4, "A", None),
            ],
            [(11, "A", old), (12, "", recent), (13, None, recent)],
        ),
        (
            [(2, "A", at(recent)), (5, "", at(recent))],
            [(12, "", recent), (14, "A", recent)],
        ),
        ([], []),
    ]
    for contact_rows, purchase_rows in batches:
        contacts_df = create_local_table(
            spark, [(n, 7, *row, False) for n, *row in contact_rows * 2], CONTACT_SCHEMA
        )
        inboxes = tmp_path / "contacts", tmp_path / "purchases"
        sources = map(
            deliver, (contacts_df, purchases(spark, *purchase_rows * 2)), inboxes
        )
        catch_up(build_conversion_job(*sources, table), str(tmp_path / "checkpoint"))
    assert cached_ids == [{2, 12}, set()] and not any(df.is_cached for df in cached_dfs)
    assert collect_sorted_rows(table.read(), "contact_id", "purchase_id") == [
        (1, 11),
        (2, 14),
        (5, 12),
    ]


@pytest.mark.parametrize("contacts_first", [True, False])
def test_conversions_respect_window_boundaries_across_edge_case_batches(
    spark, tmp_path, contacts_first
):
    table = StoredTable(spark, str(tmp_path / "matches"))
    # This timestamp falls in a daylight saving gap in the session time zone.
    start = at("2025-09-07 00:30:00.000001")
    end = start + timedelta(14)
    epsilon = timedelta(microseconds=1)
    contact_rows = [
        (1, "A", start),
        (1, "A", start),
        (2, "", start),
        (3, None, start),
        (4, "A", None),
    ]
    ts_by_id = {10: start - epsilon, 11: start, 12: end - epsilon, 13: end}
    contacts_df = create_local_table(
        spark,
        [(n, 7, customer_id, ts, False) for n, customer_id, ts in contact_rows],
        CONTACT_SCHEMA,
    )
    blank_key_rows = (14, None, str(start)), (15, "", str(start))
    purchases_df = purchases(
        spark, *((n, "A", str(ts_by_id[n])) for n in (*ts_by_id, 11)), *blank_key_rows
    )
    far_future_df = purchases_df.limit(1).selectExpr(
        "16L", "customer_id", "TIMESTAMP_NTZ '+12025-01-01'", *purchases_df.columns[3:]
    )
    batches = [
        (contacts_df, purchases_df.limit(0)),
        (contacts_df.limit(0), purchases_df.union(far_future_df)),
    ]
    first_batch, last_batch = batches if contacts_first else batches[::-1]
    for batch in (first_batch, first_batch, last_batch):
        sources = map(deliver, batch, (tmp_path / "contacts", tmp_path / "purchases"))
        catch_up(build_conversion_job(*sources, table), str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(table.read(), "contact_id", "purchase_id") == [
        (1, 11),
        (1, 12),
        (2, 15),
    ]


def test_deduplication_avoids_python_udfs(spark, tmp_path, capsys):
    stream = deliver(purchases(spark.newSession(), (1, "A", "2025-01-01")), tmp_path)
    deduplicate_stream(stream, "purchase_id").explain()
    assert "Arrow" not in capsys.readouterr().out


def test_centres_reflect_weight_decay_recency_and_customer_updates(spark, tmp_path):
    customers, history = (
        StoredTable(spark, str(tmp_path / name)) for name in ("customers", "track")
    )
    initial_centres = Centres.numbered([[0, 1, 10], [0, 5, 50]])

    def process_batch(*rows: tuple) -> np.ndarray:
        stream = deliver(purchases(spark, *rows), tmp_path / "inbox")
        job = build_centre_update_job(
            stream,
            initial_centres,
            IDENTITY_SCALER,
            customers,
            history,
            half_life=timedelta(10),
        )
        catch_up(job, str(tmp_path / "checkpoint"))
        return spark_to_pandas(history.read())[
            [*COORDINATES, "customers", "weight"]
        ].to_numpy()[-2:]

    empty_cluster = [0, 5, 50, 0, 0]
    first_state = process_batch((1, "A", "2025-01-01"), (2, "B", "2025-01-01"))
    assert first_state == approx(np.array([[0, 1, 10, 2, 2], empty_cluster]))
    # After one half-life, B is at (10, 1, 10) with half the weight and A is updated to (0, 2, 20).
    second_state = process_batch((3, "A", "2025-01-11"))
    assert second_state == approx(
        np.array([[10 / 3, 5 / 3, 50 / 3, 2, 1.5], empty_cluster])
    )
    assert process_batch((4, None, "2025-01-12")) == approx(second_state)
    # Late rows do not advance event time, but they reassign A to the other cluster.
    final_state = process_batch((5, "A", "2024-12-01"), (6, "A", "2024-12-02"))
    assert final_state == approx(np.array([[10, 1, 10, 1, 0.5], [0, 4, 40, 1, 1]]))


def test_centre_history_records_shifts_starting_from_personas(spark, tiny):
    history = spark_to_pandas(streams.stream_kmeans_update(spark, tiny))
    previous_centres = personas(tiny)
    assert (
        list(history["batch_no"].unique()) == [0, 1, 2]
        and history["as_of"].is_monotonic_increasing
    )
    for _, batch in history.groupby("batch_no"):
        centres = batch[list(COORDINATES)].to_numpy()
        assert list(batch["shift"]) == approx(
            np.linalg.norm(centres - previous_centres, axis=1)
        )
        assert batch["weight"].between(0, batch["customers"] + 1e-9).all()
        previous_centres = centres
    assert batch["customers"].sum() == len(load_web_customers(tiny))


@pytest.mark.parametrize("days", [[], [None], [1, 1, 1], [None, 1, 2, 2, 3, 9, 20]])
def test_replay_delivers_each_row_exactly_once_in_order(spark, tmp_path, days):
    rows = [(day and at("2025-01-01") + timedelta(day),) for day in days]
    feed = Feed(create_local_table(spark, rows, "seen timestamp_ntz"), "seen")
    assert feed.split(str(tmp_path), 3) == len(rows)
    delivered_rows = []
    for batch_no in range(3):
        assert feed.deliver(str(tmp_path), batch_no).isStreaming
        delivered_rows += collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/inbox/{batch_no}")
        )
    assert delivered_rows == rows


def test_backfill_preserves_session_shuffle_partitions(spark, tiny, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    streams.stream_rfm_features(session, tiny, str(tmp_path))
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"
    state_partitions = list(tmp_path.glob("features_stream/checkpoint/state/0/[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def common_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("backfills"))


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_failed_backfill_resumes_in_shared_directory(
    spark, odd, common_folder, monkeypatch, name
):
    job = all_jobs()[name]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(replay, "catch_up", lambda *args: catch_up(*args) or 1 / 0)
        job(spark, odd, common_folder)
    resumed_df = job(spark, odd, common_folder)
    if reference_sql := getattr(streams_sql, name.upper(), None):
        assert_matches_sql(resumed_df, reference_sql, odd)
    else:
        assert_same_rows(resumed_df.collect(), job(spark, odd).collect())
