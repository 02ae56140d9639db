"""Tests for transaction cleaning, the cleaning report and input validation."""

from datetime import date
from decimal import Decimal

import pytest

from buyerscope.operators import cleaning
from buyerscope.operators.bounded import create_local_table
from tests.tables import RAW_SCHEMA, at, collect_sorted_rows

# Synthetic test data, including deliberately bad values.
VALID_ROWS = [
    ("A", "2025-12-31", "10.50"),
    ("A", "2025-12-31", "10.50"),
    ("", "2025-03-01", "1e2"),
    ("F", "2025-04-01", "0.004"),
]
REJECTION_REASONS_BY_ROW = {
    (None, "2025-12-30", "20"): "missing_id",
    ("B", "not-a-date", "-30"): "bad_time,not_positive",
    ("B", "2025-02-30", "abc"): "bad_time,bad_amount",
    ("C", "2025-06-01", "0"): "not_positive",
    ("C", "2025-06-02", "-5"): "not_positive",
    ("D", "2025-01-01", "NaN"): "bad_amount",
}


@pytest.fixture
def raw(spark):
    return create_local_table(
        spark, [*VALID_ROWS, *REJECTION_REASONS_BY_ROW], RAW_SCHEMA
    )


def test_casts_valid_rows_and_keeps_duplicates(raw):
    assert collect_sorted_rows(cleaning.clean_transactions(raw)) == [
        ("", at("2025-03-01"), 100.0),
        ("A", at("2025-12-31"), 10.5),
        ("A", at("2025-12-31"), 10.5),
        ("F", at("2025-04-01"), 0.004),
    ]


def test_report_counts_cells_and_rows(raw):
    assert cleaning.cleaning_report(raw).first().asDict() == {
        "input_rows": 10,
        "missing_cells": 5,
        "incomplete_rows": 4,
        "non_positive_rows": 2,
        "kept_rows": 4,
    }


def test_report_is_all_zeros_for_empty_input(raw):
    assert collect_sorted_rows(cleaning.cleaning_report(raw.limit(0))) == [
        (0, 0, 0, 0, 0)
    ]


def test_every_row_is_either_accepted_or_rejected(raw):
    screened_df = cleaning.screen_transactions(raw)
    assert {
        row[:3]: row[3]
        for row in collect_sorted_rows(cleaning.select_rejected_rows(screened_df))
    } == REJECTION_REASONS_BY_ROW
    assert collect_sorted_rows(
        cleaning.select_valid_rows(screened_df)
    ) == collect_sorted_rows(cleaning.valid_transactions(raw))


def test_cleans_double_date_and_decimal_columns(spark):
    rows = [
        (1.0, date(2025, 9, 7), Decimal("2.50")),
        (float("nan"), date(2025, 1, 2), Decimal(1)),
    ]
    typed_df = create_local_table(
        spark, rows, "customer_id double, order_ts date, amount decimal(9,2)"
    )
    assert collect_sorted_rows(cleaning.clean_transactions(typed_df)) == [
        (1.0, at("2025-09-07"), 2.5)
    ]


def test_missing_columns_are_reported_in_sorted_order(raw):
    with pytest.raises(ValueError, match="amount, customer_id"):
        cleaning.clean_transactions(raw.select("order_ts"))


def test_empty_input_raises(raw):
    with pytest.raises(ValueError, match="holds no transactions"):
        cleaning.clean_transactions(raw.limit(0))


def test_input_without_valid_rows_raises(spark):
    with pytest.raises(ValueError, match="no valid transaction"):
        cleaning.clean_transactions(
            create_local_table(spark, REJECTION_REASONS_BY_ROW, RAW_SCHEMA)
        )
