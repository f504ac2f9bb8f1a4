"""Test the CSV reader on synthetic files, including malformed ones."""

import csv
import gzip
import io
import random

import pytest

from tallylake import DeliveryRefused
from tallylake.session import settings
from tallylake.sources import csv_lines
from tallylake.sources.csv_records import parse_orders, parse_products
from tests.made_up_data import format_csv_line
from tests.support import get_executed_plan, rows, stages_run


@pytest.fixture
def tiny_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        yield


def read_orders(spark, input_dir, **options):
    return parse_orders(
        csv_lines.from_files(spark, str(input_dir), **options).numbered_records()
    )


def test_order_ids_follow_file_and_line_order_across_splits(
    spark, tmp_path, tiny_splits
):
    expected = []
    for name in ["B.csv", "a b.csv", "a!.csv", "a+.csv"]:
        lines = [""] * 2000 + ["CustomerID,OrderDate"]
        for _ in range(250):
            order_id = len(expected) + 1
            lines += [""] * (order_id % 7 == 0) + [f"{order_id},2024-01-01"]
            expected.append((order_id, order_id, len(lines)))
        (tmp_path / name).write_text("\n".join(lines))
    (tmp_path / "Empty.csv").write_text("")
    (tmp_path / "Header.csv").write_text("CustomerID\n")
    assert (
        rows(read_orders(spark, tmp_path), "OrderID", "CustomerID", "line_no")
        == expected
    )


@pytest.mark.parametrize("other_file", ["CustomerID\n3\n", 'products\n"[\n]"\n'])
def test_numbering_does_not_materialize_or_shuffle_orders(
    spark, tmp_path, no_broadcast, other_file
):
    (tmp_path / "a.csv").write_text(other_file)
    (tmp_path / "orders.csv").write_text("CustomerID\n1\n\n2\n")
    with csv_lines.open_files(spark, str(tmp_path)) as lines:
        orders_df = parse_orders(lines.numbered_records())
        assert rows(orders_df.filter("CustomerID < 3"), "OrderID", "CustomerID") == [
            (2, 1),
            (3, 2),
        ]
        plan = get_executed_plan(orders_df)
    assert "FileScan text" in plan and "ShuffleQueryStage" not in plan


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'\xef\xbb\xbf"CustomerID",ShipperID\r\n1,2\r\n\r\n'
    )
    (tmp_path / "2.csv").write_text(
        "ShipperID,customerid,CustomerID,CustomerID\n4,9,3,9\n"
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"CustomerID\n5\n"))
    orders_df = read_orders(spark, tmp_path)
    expected = [(1, 1, 2), (2, 3, 4), (3, 5, None)]
    assert rows(orders_df, "OrderID", "CustomerID", "ShipperID") == expected


def test_flags_extra_and_invalid_fields_but_not_missing_fields(spark, tmp_path):
    records = {
        "1": False,
        '"NA",': False,
        "1,2,": True,
        "1,2,,,,x": True,
        "1,x": True,
        " ": True,
    }
    (tmp_path / "orders.csv").write_text("\n".join(["CustomerID,ShipperID", *records]))
    assert dict(rows(read_orders(spark, tmp_path), "line_text", "bad_cells")) == records


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_product_names_round_trip_across_splits(spark, tmp_path, tiny_splits, line_end):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        "🚚",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "\t",
        "'",
    ]
    names = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(500)]
    records = [("ProductID", "ProductName"), *enumerate([*names, "long\n" * 900])]
    text = "".join(format_csv_line(record) + line_end for record in records)
    (tmp_path / "products.csv").write_bytes(text.encode())
    products_df = parse_products(csv_lines.from_files(spark, str(tmp_path))).filter(
        "is_record"
    )
    assert (
        rows(products_df.filter("NOT bad_cells"), "ProductID", "ProductName")
        == records[1:]
    )


def test_parses_multiline_header(spark, tmp_path):
    (tmp_path / "orders.csv").write_text('"Sales\nchannel",CustomerID\nweb,5\n')
    assert rows(read_orders(spark, tmp_path), "OrderID", "CustomerID", "line_no") == [
        (1, 5, 3)
    ]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "orders.csv").write_text('CustomerID,products\n1,12" pie\n2,9" pie\n')
    assert rows(read_orders(spark, tmp_path), "products") == [('12" pie',), ('9" pie',)]


def test_unclosed_quote_does_not_consume_later_records(spark, tmp_path):
    (tmp_path / "orders.csv").write_text('CustomerID,products\n1,"[\n2,[]\n')
    with pytest.raises(DeliveryRefused, match="orders.csv, line 2"):
        read_orders(spark, tmp_path)
    single_line_df = read_orders(spark, tmp_path, multiline=False)
    assert rows(single_line_df, "CustomerID", "bad_cells") == [(1, True), (2, False)]


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_mixed_quotes_and_line_endings_match_python_csv_reader(
    spark, tmp_path, tiny_splits, line_end
):
    rng = random.Random(4)
    tokens = ["x", "y", ",", ',"', '"', '""', '",', "\n", "\r", "\r\n"]
    body = "".join(rng.choices(tokens, k=30_000))
    text = f'ProductID,ProductName{line_end}{body}x",x{line_end}1,12" pie{line_end}2,"a\nb"'
    (tmp_path / "products.csv").write_bytes(text.encode())
    records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    expected = [
        (n, "".join(fields[1:2]) or None) for n, fields in enumerate(records, 1)
    ]
    products_df = parse_products(
        csv_lines.from_files(spark, str(tmp_path)).numbered_records()
    )
    assert rows(products_df, "record_no", "ProductName") == expected
    assert [name for _, name in expected[-2:]] == ['12" pie', "a\nb"]


def test_records_have_no_field_or_line_count_limit(spark, tmp_path):
    multiline_value = "[" + "\n" * 1_000_001 + "]"
    many_fields = ",x" * 21_000
    (tmp_path / "orders.csv").write_text(
        f'CustomerID,products\n1{many_fields}\n2,"{multiline_value}"'
    )
    orders = rows(read_orders(spark, tmp_path), "CustomerID", "bad_cells", "products")
    assert orders == [(1, True, "x"), (2, False, multiline_value)]


def test_multiline_records_are_reassembled_without_being_shuffled(spark, tmp_path):
    records = "".join(f'{number},"[\na,\n\nb]"\n' for number in range(1, 6001))
    (tmp_path / "orders.csv").write_text(f"CustomerID,products\n{records}")
    with stages_run(spark) as stages:
        lines = csv_lines.from_files(spark, str(tmp_path))
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert rows(lines.rows, "line_no") == [(number,) for number in range(1, 24_002)]
    orders_df = parse_orders(lines.numbered_records())
    expected = [
        (number, number, 4 * number - 2, "[\na,\n\nb]") for number in range(1, 6001)
    ]
    assert rows(orders_df, "OrderID", "CustomerID", "line_no", "products") == expected


def test_multiline_records_preserve_non_utf8_bytes_across_arrow_batches(
    spark, tmp_path
):
    records = [b'%d,"caf\xe9%s"' % (number, b"\n" * number) for number in range(1, 9)]
    (tmp_path / "orders.csv").write_bytes(
        b"\n\n".join([b"CustomerID,products", *records])
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        records_df = csv_lines.from_files(spark, str(tmp_path)).numbered_records().rows
    assert rows(records_df.selectExpr("record_no", "binary(line_text)")) == list(
        enumerate(records, 1)
    )
