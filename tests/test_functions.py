"""Tests for column expressions: parsing, time arithmetic, money and random sampling."""

import csv
import io
from decimal import Decimal
from functools import partial

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, transform
from pytest import approx

from buyerscope.functions import draws, money, parsing, times
from buyerscope.functions.csv_lines import split_fields, unquote
from buyerscope.functions.formatting import plain_decimal
from buyerscope.operators.bounded import create_local_table
from tests.synthetic_shop import standard_normal
from tests.tables import at

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, inputs, input_type="string") -> dict:
    df = create_local_table(
        spark, [(value,) for value in inputs], f"value {input_type}"
    )
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_iso_time(spark):
    valid = {
        "2025-03-04": at("2025-03-04"),
        "  2024-02-29 23:59:59 ": at("2024-02-29 23:59:59"),
        "2025-03-04T05:06:07.123456Z": at("2025-03-04 05:06:07.123456"),
        "2025-03-04T05:06:07.5+02:00": at("2025-03-04 05:06:07.5"),
        "2025-09-07 00:30:00": at("2025-09-07 00:30"),
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-3-4",
        "2025-02-29",
        "0000-01-01",
        "03/04/2025",
        "2025-03-04Z",
    ]
    invalid += [
        "2025-03-04 05:06",
        "2025-03-04 24:00:00",
        "2025-03-04 05:06:60",
        "2025-03-04\n",
    ]
    invalid += [
        "2025-03-04 05:06:07.1234567",
        "\t2025-03-04",
        "２０２５-03-04",
        "today",
    ]
    assert apply_column_function(
        spark, parsing.parse_iso_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_formatted_time(spark):
    valid = {"03/04/2025": at("2025-04-03"), " 07/09/2025 ": at("2025-09-07")}
    invalid = [
        None,
        "3/4/2025",
        "31/02/2025",
        "03/04/25",
        "03/04/2025 10:00",
        "01/01/0000",
    ]
    parse_day_first = partial(parsing.parse_formatted_time, pattern="dd/MM/yyyy")
    parsed = apply_column_function(spark, parse_day_first, [*valid, *invalid])
    assert parsed == valid | dict.fromkeys(invalid)


def test_parse_number(spark):
    valid = {
        "10.50": 10.5,
        " -3 ": -3.0,
        "+7.": 7.0,
        ".5": 0.5,
        "1e2": 100.0,
        "2.5E-1": 0.25,
    }
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "€5",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "1 2",
    ]
    parsed = apply_column_function(
        spark,
        lambda text: parsing.finite_or_null(parsing.parse_number(text)),
        [*valid, *invalid],
    )
    assert parsed == valid | dict.fromkeys(invalid)


def test_parse_decimal_comma(spark):
    valid = {"12,50": 12.5, " -0,5": -0.5}
    invalid = ["1,249", "1,249.00", "+1,5", ",5", "5,"]
    assert apply_column_function(
        spark, parsing.parse_decimal_comma, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_whole_days_between_floors_elapsed_time(spark):
    expected = {
        at("2025-12-31"): 1,
        at("2025-12-31 00:00:00.000001"): 0,
        at("2026-01-01"): 0,
        at("2026-01-01 06:00"): -1,
        at("2025-07-01"): 184,
        at("0001-01-01 00:00:00.000001"): 739_615,
    }

    def compute_recency(timestamp):
        return times.whole_days_between(timestamp, times.wall_clock("2026-01-01"))

    assert (
        apply_column_function(spark, compute_recency, expected, "timestamp_ntz")
        == expected
    )


def test_rounding_matches_numpy(spark):
    values = [0.125, 0.545, 1.015, 2.675, -0.125, *(np.arange(2000) / 1000).tolist()]
    rounded = apply_column_function(spark, money.round_to_hundredths, values, "double")
    assert rounded == {value: np.round(value, 2) for value in values}


def amount_list_strategy(places: int):
    return st.lists(
        st.decimals("0.001", "99999", places=places), min_size=1, max_size=200
    )


@settings(few_examples, max_examples=24)
@given(amount_list_strategy(places=3) | amount_list_strategy(places=12))
@example([Decimal("10.1250000004")])
@example([Decimal("0.0025"), Decimal("0.0025000001")])
@example([Decimal("1e-10")])
def test_sums_round_like_exact_decimals(spark, amounts):
    df = create_local_table(
        spark, [(float(amount),) for amount in amounts], "amount double"
    )
    total = money.exact_sum("amount")
    expected = float(sum(amounts, Decimal(0)))
    assert df.agg(total, money.round_to_hundredths(total)).first() == (
        approx(expected, rel=1e-15, abs=0),
        np.round(expected, 2),
    )


@few_examples
@given(
    st.lists(st.floats(-1e15, 1e15, allow_subnormal=False).filter(bool), max_size=50)
)
@example([250.0, 0.002, 1e-7, 10000007.0, -12345678.9, 2e23, 0.1 + 0.2, 1e300, 0.0])
def test_plain_decimal_returns_shortest_round_trip_string(spark, values):
    for value, text in apply_column_function(
        spark, plain_decimal, values, "double"
    ).items():
        shortest = np.format_float_positional(value, trim="0")
        assert float(text) == value
        assert (len(text), text.index(".")) == (len(shortest), shortest.index("."))


def test_exact_sum_approximates_huge_amounts_without_failing(spark):
    df = create_local_table(spark, [(1e300,), (1e300,), (0.01,)], "amount double")
    assert df.agg(money.exact_sum("amount")).first()[0] == approx(2e300)


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=6), min_size=2, max_size=5), max_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    fields_by_line = {}
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        fields_by_line[buffer.getvalue()] = [field or None for field in fields]
    assert (
        apply_column_function(
            spark, lambda line: transform(split_fields(line), unquote), fields_by_line
        )
        == fields_by_line
    )


def test_split_fields_handles_malformed_quoting_and_very_long_lines(spark):
    malformed_lines = ['"a,b', 'a"b,c', '"a"b,c', ' "a",b']
    long_lines = {'"' + 'x""' * 200_000 + '",y': 2, '"a",' * 100_000: 100_001}
    field_counts = apply_column_function(
        spark,
        lambda line: array_size(split_fields(line)),
        [*malformed_lines, *long_lines],
    )
    assert field_counts == dict.fromkeys(malformed_lines) | long_lines


def test_random_samples_match_expected_distributions(spark):
    uniform_a, uniform_b = (draws.uniform(1, salt, "id") for salt in "ab")
    sample_df = spark.range(200_000).select(
        uniform_a,
        uniform_b,
        standard_normal(uniform_a, uniform_b),
        draws.unit_poisson(uniform_a),
    )
    sample = np.array(sample_df.toArrow().columns)
    assert sample.mean(1) == approx([0.5, 0.5, 0, 1], abs=0.01)
    assert sample.var(1) == approx([1 / 12, 1 / 12, 1, 1], rel=0.02)
    assert np.corrcoef(sample[:2])[0, 1] == approx(0, abs=0.01)
