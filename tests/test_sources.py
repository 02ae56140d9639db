"""Tests for input tables, synthetic orders, uploads and CSV exports."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from pytest import approx

from buyerscope.operators.bounded import create_local_table
from buyerscope.operators.cleaning import clean_transactions
from buyerscope.operators.labels import label_customers
from buyerscope.operators.segmentation import CUSTOMER_COLUMNS
from buyerscope.sources import exports, scratch
from buyerscope.sources.files import FileSystemClient
from buyerscope.sources.tables import (
    CATALOG_FORMAT,
    FILE_FORMATS,
    TransactionSource,
    as_transactions,
)
from buyerscope.sources.uploads import UploadStore
from tests.odd_tables import HEADER
from tests.six_customers import make_clustered_customers
from tests.synthetic_shop import SyntheticShop
from tests.tables import (
    TYPED_SCHEMA,
    at,
    read_csv_rows,
    orders,
    collect_sorted_rows,
    spark_to_pandas,
)

FILE_SCHEMA = "file_id long, csv_text string"


@pytest.fixture
def many_files(spark):
    """Return a session with AQE disabled, so even small exports write multiple part files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_transactions_round_trip_in_every_file_format(spark, tmp_path, file_format):
    original_df = orders(
        spark, ("007", "2025-09-07 00:30:00.250", 1.5), ("B", "2025-01-02", 1e7)
    )
    path = str(tmp_path / "orders")
    original_df.toDF("Who", "When", "Sum").write.option("header", True).save(
        path, file_format
    )
    source = TransactionSource(path, file_format, "Who", "When", "Sum")
    assert collect_sorted_rows(
        clean_transactions(source.read(spark))
    ) == collect_sorted_rows(original_df)


def test_source_reads_catalog_table(spark):
    orders(spark, ("A", "2025-01-01", 1.0)).createOrReplaceTempView("shop_orders")
    assert TransactionSource("shop_orders", CATALOG_FORMAT).read(spark).count() == 1


def test_mapped_column_overrides_existing_column_with_standard_name(spark):
    source_df = create_local_table(
        spark, [(1, "t", 2.0, 3.0)], "id int, at string, amount double, net double"
    )
    renamed_df = as_transactions(source_df, "id", "at", "net")
    assert renamed_df.first().asDict() == {
        "customer_id": 1,
        "order_ts": "t",
        "amount": 3.0,
    }
    with pytest.raises(ValueError, match="ID, total"):
        as_transactions(source_df, "ID", "at", "total")


def test_source_version_changes_when_files_change(spark, tmp_path):
    path = tmp_path / "orders [new].csv"
    path.write_text("customer_id,order_ts,amount\nA,2025-01-01,1\n")
    source = TransactionSource(str(tmp_path), "csv")
    initial_version = source.version(spark)
    assert source.version(spark) == initial_version
    path.write_text("customer_id,order_ts,amount\nA,2025-01-01,2\n")
    os.utime(path, (0, 0))
    assert source.version(spark) != initial_version


def test_synthetic_shop_respects_default_settings(spark):
    orders_pdf = spark_to_pandas(SyntheticShop().read(spark))
    assert set(orders_pdf["customer_id"]) == {
        f"CUST{number:04d}" for number in range(1, 351)
    }
    assert set(orders_pdf.groupby("customer_id").size()) == set(range(3, 9))
    assert orders_pdf["order_ts"].between("2024-01-01", "2025-12-31").all()
    assert (orders_pdf["order_ts"] == orders_pdf["order_ts"].dt.normalize()).all()
    assert (orders_pdf["amount"] >= 5).all() and (
        orders_pdf["amount"] == orders_pdf["amount"].round(2)
    ).all()


def test_synthetic_shop_statistics_and_determinism_at_scale(spark):
    large_df = SyntheticShop(num_customers=40_000).read(spark)
    stats = large_df.agg(
        F.count("*"), avg("amount"), F.min("order_ts"), F.max("order_ts")
    ).first()
    assert stats[:2] == approx((5.5 * 40_000, 126.5), rel=0.01)
    assert stats[2:] == (datetime(2024, 1, 1), datetime(2025, 12, 31))
    assert not large_df.where("customer_id = 'CUST12345'").isEmpty()
    subset_rows = collect_sorted_rows(
        large_df.where("length(customer_id) = 8 AND customer_id <= 'CUST0350'")
    )
    assert subset_rows == collect_sorted_rows(SyntheticShop().read(spark))
    assert subset_rows != collect_sorted_rows(SyntheticShop(random_state=1).read(spark))


def test_uploads_are_split_into_transactions_and_quarantine(spark, tmp_path):
    # Synthetic test data with deliberately malformed lines.
    csv_texts = [
        f'{HEADER}\n\nA,2025-01-01,5\n"B,2025-01-01,5\nC,5\nD,soon,0',
        "Name\nE",
        HEADER,
        None,
    ]
    store = UploadStore(spark, str(tmp_path))
    store.load(create_local_table(spark, enumerate(csv_texts), FILE_SCHEMA))
    assert collect_sorted_rows(store.transactions.read()) == [
        (0, 3, "A", at("2025-01-01"), 5.0)
    ]
    assert collect_sorted_rows(store.quarantine.read()) == [
        (0, 4, '"B,2025-01-01,5', "broken_quoting"),
        (0, 5, "C,5", "field_count"),
        (0, 6, "D,soon,0", "bad_time,not_positive"),
        (1, None, None, "missing_columns"),
        (1, 2, "E", "missing_columns"),
        (2, None, None, "empty"),
        (3, None, None, "missing_columns"),
    ]


def test_uploads_are_loaded_exactly_once_despite_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    def make_uploads(count):
        return create_local_table(
            spark, enumerate([f"{HEADER}\nA,2025-01-01,5\nbad"] * count), FILE_SCHEMA
        )

    store = UploadStore(spark, str(tmp_path))
    store.load(make_uploads(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.files, "append", lambda *_: 1 / 0)
        store.load(make_uploads(2))
    store.load(make_uploads(3))
    store.load(make_uploads(3))
    for table in (store.transactions, store.quarantine, store.files):
        assert collect_sorted_rows(table.read(), "file_id") == [(0,), (1,), (2,)]


def test_transaction_export_round_trips_edge_case_values(many_files, tmp_path):
    texts = [
        " ",
        " a ",
        ",",
        '"',
        '""',
        'a"',
        "\\",
        '\\"',
        "\n",
        "\r",
        "a\r\nb",
        "\n\n",
        "#",
        "\t",
    ]
    texts += [
        "\ufeffé",
        "null",
        "NaN",
        "customer_id",
        "\0",
        "a\0",
        "'",
        "\u2028",
        "x" * 100_000,
    ]
    amounts = [0.1 + 0.2, 1e-7, 12345678.9, 1e300]
    rows = [
        (text, at("2025-09-07 00:30:00.000001"), amounts[index % 4], text)
        for index, text in enumerate(texts)
    ]
    rows += [
        ("", at("0001-01-01"), 1.0, None),
        ("Z", at("9999-12-31 23:59:59.999999"), 1.0, None),
    ]
    orders_df = create_local_table(many_files, rows, f"{TYPED_SCHEMA}, note string")
    path = exports.export_transactions(orders_df, str(tmp_path))
    assert collect_sorted_rows(
        exports.read_csv(many_files, path, orders_df.schema)
    ) == sorted(rows)


def test_nested_columns_are_exported_as_json(spark, tmp_path):
    nested_df = orders(spark, ("A", "2025-01-01", 1.0)).withColumn(
        "items", lit(["tea", "cup"])
    )
    rows = read_csv_rows(Path(exports.export_transactions(nested_df, str(tmp_path))))
    assert rows == [["A", "2025-01-01 00:00:00.000000", "1.0", '["tea","cup"]']]
    assert [path.name for path in tmp_path.iterdir()] == [exports.TRANSACTIONS_CSV]


def test_duplicate_rows_are_spread_across_part_files(many_files, tmp_path):
    duplicates_df = orders(many_files, *[("A", "2025-01-01", 1.0)] * 800)
    path = Path(exports.export_transactions(duplicates_df, str(tmp_path)))
    assert (
        max(len(part_file.read_text().splitlines()) for part_file in path.glob("*.csv"))
        < 200
    )


@pytest.mark.parametrize("most", [exports.MAX_PARTS, 3])
def test_customer_export_is_sorted_across_part_files(
    many_files, tmp_path, monkeypatch, most
):
    monkeypatch.setattr(exports, "MAX_PARTS", most)
    labelled_df = label_customers(
        make_clustered_customers(many_files, [0, 1, 1, 2, 3, 3])
    )
    high_spend_df = labelled_df.withColumn("monetary", col("monetary") * 1e5)
    path = exports.export_customers(high_spend_df, str(tmp_path))
    assert 1 < len(list(Path(path).glob("*.csv"))) <= most
    rows = read_csv_rows(Path(path), CUSTOMER_COLUMNS)
    assert rows[0] == [
        "C4",
        "90",
        "2",
        "80000000.00",
        "2",
        "4",
        "4",
        "10",
        "2",
        "At-Risk",
        "3.20",
    ]
    expected_ids = ["C4", "C1", "C5", "C6", "C2", "C3"]
    assert [row[0] for row in rows] == expected_ids
    numbered_df = exports.read_numbered_csv(many_files, path, exports.customer_schema())
    assert collect_sorted_rows(numbered_df, "row_no", "customer_id") == list(
        enumerate(expected_ids, start=1)
    )


def test_export_is_overwritten_only_after_successful_write(spark, tmp_path):
    exports.write_csv(spark.range(5), str(tmp_path), "numbers.csv")
    exports.write_csv(spark.range(2), str(tmp_path), "numbers.csv")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        exports.write_csv(failing_df, str(tmp_path), "numbers.csv")
    assert read_csv_rows(tmp_path / "numbers.csv") == [["0"], ["1"]]
    (backup_path,) = tmp_path.glob("_replaced/*/numbers.csv")
    assert len(read_csv_rows(backup_path)) == 5


def test_failed_rename_preserves_previous_export(spark, tmp_path, monkeypatch):
    exports.write_csv(spark.range(2), str(tmp_path), "numbers.csv")
    original_rename = FileSystemClient.rename
    monkeypatch.setattr(
        FileSystemClient,
        "rename",
        lambda self, src, dst: (
            1 / 0 if "_staging" in src else original_rename(self, src, dst)
        ),
    )
    with pytest.raises(ZeroDivisionError):
        exports.write_csv(spark.range(5), str(tmp_path), "numbers.csv")
    assert read_csv_rows(tmp_path / "numbers.csv") == [["0"], ["1"]]


def test_export_uses_custom_headers_and_avoids_scientific_notation(spark, tmp_path):
    orders_df = orders(
        spark, ("A", "2025-01-01", 10000007.0), ("B", "2025-01-01", 0.0002)
    )
    path = exports.export_transactions(
        orders_df, str(tmp_path), {"customer_id": "Id", "amount": "Sum"}
    )
    rows = read_csv_rows(Path(path), ["Id", "order_ts", "Sum"])
    assert [row[2] for row in rows] == ["10000007.0", "0.0002"]


def test_release_scratch_deletes_only_scratch_tables(spark):
    scratch_df = scratch.materialize(spark.range(3), "numbers")
    output_path = scratch.new_output_path(spark, "kept")
    spark.range(2).write.parquet(output_path)
    scratch_files = [Path(urlparse(path).path) for path in scratch_df.inputFiles()]
    shared_dir = urlparse(scratch.get_shared_folder(spark)).path
    assert scratch_files and all(
        path.exists() and path.is_relative_to(shared_dir) for path in scratch_files
    )
    scratch.release_scratch(spark)
    assert not any(path.exists() for path in scratch_files)
    assert spark.read.parquet(output_path).count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
