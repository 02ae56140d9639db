"""Boundary tests for the campaign jobs, using small inputs with hand-computed results."""

import random
from datetime import date, datetime, timedelta

import pytest

from buyerscope.operators import campaigns
from buyerscope.operators.bounded import create_local_table
from buyerscope.plans import marketing
from buyerscope.sources.exports import AUDIENCES_CSV
from buyerscope.sources.tables import read_table
from tests.tables import TYPED_SCHEMA, at, read_csv_rows, orders, collect_sorted_rows

CAMPAIGN_SCHEMA = (
    "campaign_id long, target_segment string, market string, starts_on date,"
    " cost_per_contact double"
)
CONTACT_SCHEMA = "contact_id long, campaign_id long, customer_id string, sent_at timestamp_ntz, holdout boolean"
END_OF_DAY = "23:59:59.999999"


def two_campaigns(spark):
    start = date(2026, 1, 31)
    rows = [(1, "x", None, start, 0.5), (2, "x", "North", start, None)]
    return create_local_table(spark, rows, CAMPAIGN_SCHEMA)


def make_contacts(spark, *rows):
    typed_rows = [
        (contact_id, campaign_id, customer_id, at(sent_at), holdout)
        for contact_id, campaign_id, customer_id, sent_at, holdout in rows
    ]
    return create_local_table(spark, typed_rows, CONTACT_SCHEMA)


def test_response_window_includes_start_and_excludes_end(spark):
    contacts = [
        (n, 1, customer_id, "2025-03-01", customer_id == "E")
        for n, customer_id in enumerate("ABCDE")
    ]
    orders_df = orders(
        spark,
        ("A", "2025-03-01", 1.0),
        ("B", "2025-03-15", 1.0),
        ("C", f"2025-03-14 {END_OF_DAY}", 1.0),
        ("D", f"2025-02-28 {END_OF_DAY}", 1.0),
        ("E", "2025-03-02", 1.0),
    )
    result = campaigns.lift(
        two_campaigns(spark), make_contacts(spark, *contacts, contacts[0]), orders_df
    )
    assert collect_sorted_rows(result) == [
        (1, "x", 4, 2, 1, 1, -0.5),
        (2, "x", 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("response_days", [0, 1, 14])
def test_conversions_match_brute_force(spark, response_days):
    rng = random.Random(response_days)
    window = timedelta(days=response_days)

    def generate_event():
        event_ts = datetime(1969, 12, 1) + timedelta(hours=12 * rng.randrange(140))
        return f"C{rng.randrange(40)}", event_ts

    order_events = [generate_event() for _ in range(160)]
    contacts = [(n, 1 + n % 2, *generate_event(), False) for n in range(600)]
    conversions = [
        campaign_id
        for _, campaign_id, customer_id, sent_at, _ in contacts
        if any(
            buyer_id == customer_id and sent_at <= order_ts < sent_at + window
            for buyer_id, order_ts in order_events
        )
    ]
    result = campaigns.lift(
        two_campaigns(spark),
        create_local_table(spark, contacts, CONTACT_SCHEMA),
        create_local_table(
            spark, [(*order, 1.0) for order in order_events], TYPED_SCHEMA
        ),
        response_days,
    )
    expected = [(campaign_id, conversions.count(campaign_id)) for campaign_id in (1, 2)]
    assert collect_sorted_rows(result, "campaign_id", "treated_converted") == expected


def test_attribution_credits_last_touch_and_breaks_ties_by_highest_id(spark):
    contacts_df = make_contacts(
        spark,
        (10, 1, "A", "2025-03-01", False),
        (11, 2, "A", "2025-03-01", False),
        (12, 1, "A", "2025-03-05", True),
        (13, 1, "B", "2025-03-01", False),
    )
    orders_df = orders(
        spark,
        ("A", "2025-03-01", 1.0),
        ("A", "2025-03-06", 2.0),
        ("A", "2025-03-15", 4.0),
        ("B", f"2025-02-28 {END_OF_DAY}", 8.0),
        ("B", f"2025-03-14 {END_OF_DAY}", 16.0),
    )
    result = campaigns.last_touch_attribution(
        two_campaigns(spark), contacts_df, orders_df
    )
    assert collect_sorted_rows(result) == [
        (1, 2, 1, 1, 16.0, 1.0),
        (2, 1, 2, 1, 3.0, None),
    ]


def test_features_use_only_orders_placed_and_received_before_contact(spark):
    order_dates = [("02-01", "02-01"), ("02-20", "03-02"), ("03-01", "02-01")]
    rows = [
        ("A", at(f"2025-{placed}"), 5.0, at(f"2025-{received}"))
        for placed, received in order_dates
    ]
    orders_df = create_local_table(
        spark, rows, f"{TYPED_SCHEMA}, received_at timestamp_ntz"
    )
    contact_dates = "2025-02-01", "2025-03-01", "2025-03-03"
    contacts_df = make_contacts(
        spark, *((n, 1, "A", day, False) for n, day in enumerate(contact_dates))
    )
    assert collect_sorted_rows(
        campaigns.features_at_contact(contacts_df, orders_df)
    ) == [
        (0, 1, "A", None, 0, 0.0),
        (1, 1, "A", 28, 1, 5.0),
        (2, 1, "A", 2, 3, 15.0),
    ]


def test_customers_are_suppressed_for_exactly_thirty_days_after_contact(spark):
    customers = [
        (customer_id, "x", 9.0 if customer_id == "D" else 1.0)
        for customer_id in "ABCDEF"
    ]
    segmented_df = create_local_table(
        spark, customers, "customer_id string, segment string, monetary double"
    )
    accounts = [
        (
            customer_id,
            "North" if customer_id == "C" else None,
            customer_id != "E" or None,
        )
        for customer_id in "ABCDE"
    ]
    contacts_df = make_contacts(
        spark,
        (1, 9, "A", "2026-01-01", False),
        (2, 9, "B", f"2025-12-31 {END_OF_DAY}", False),
        (3, 9, "C", "2026-01-31", False),
        (4, 9, "D", "2026-01-15", True),
    )
    audiences_df = campaigns.audiences(
        segmented_df,
        create_local_table(
            spark, accounts, "customer_id string, market string, opt_in boolean"
        ),
        two_campaigns(spark),
        contacts_df,
        create_local_table(spark, [("x", "call")], "segment string, strategy string"),
    )
    assert collect_sorted_rows(
        audiences_df, "campaign_id", "priority", "customer_id", "strategy"
    ) == [
        (1, 1, "D", "call"),
        (1, 2, "B", "call"),
        (1, 3, "C", "call"),
        (2, 1, "C", "call"),
    ]


def test_exports_audience_per_planned_campaign_and_overwrites_on_rerun(
    spark, tiny, odd, tmp_path
):
    header = "customer_id", "segment", "monetary", "priority", "strategy"
    for data_dir in (tiny, odd):
        audiences_df = marketing.campaign_audiences(
            spark, data_dir, str(tmp_path)
        ).orderBy("priority")
        planned_df = read_table(spark, data_dir, "campaigns").filter(
            "starts_on >= '2026-01-01'"
        )
        expected = {
            f"campaign_id={row.campaign_id}": [] for row in planned_df.collect()
        }
        for row in audiences_df.collect():
            expected[f"campaign_id={row.campaign_id}"].append(row.customer_id)
        partition_dirs = (tmp_path / AUDIENCES_CSV).glob("campaign_id=*")
        assert {
            path.name: [row[0] for row in read_csv_rows(path, header)]
            for path in partition_dirs
        } == expected
    assert [] in expected.values()
