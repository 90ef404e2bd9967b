"""Tests for reading, conforming, parsing and writing data."""

import csv
import io
import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.schema import ORDER_COLUMNS, RAW_ORDERS
from orderlens.sources.conform import conform_orders
from orderlens.sources.csv_lines import parse_order_lines, read_file_lines
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import MissingColumnsError, read_table, stream_table
from orderlens.sources.warehouse import read_warehouse_orders
from tests.support import make_df, order, collect_tuples, collect_sorted

SPECIAL_CHARACTERS = 'a,"\\\n\r \t#\0é\ufeff\u2028\U0001f5b1'


def random_special_text(rng):
    return rng.choice(
        [None, *["".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(5)))] * 5]
    )


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_read_error_lists_missing_columns(spark, tmp_path, read):
    incomplete = make_df(spark, [order(1)]).drop("region", "status")
    incomplete.write.parquet(f"{tmp_path}/raw_orders.parquet")
    with pytest.raises(MissingColumnsError, match="region, status"):
        read(spark, str(tmp_path), "raw_orders")


@pytest.mark.parametrize("stored_as", ["long", "int"])
def test_read_table_applies_declared_schema(spark, tmp_path, stored_as):
    expected = make_df(spark, [order(1)])
    stored = expected.withColumn("quantity", expected.quantity.cast(stored_as))
    stored = stored.selectExpr("1 AS extra", *reversed(stored.columns))
    stored.write.parquet(f"{tmp_path}/raw_orders.parquet")
    actual = read_table(spark, str(tmp_path), "raw_orders")
    assert actual.dtypes == expected.dtypes and collect_tuples(
        actual
    ) == collect_tuples(expected)


def test_conform_orders_casts_strings_and_drops_extra_columns(spark):
    columns = ["line", *(name.title() for name in ORDER_COLUMNS), "extra"]
    records = [
        (
            "1",
            " O1",
            "2024-01-05 23:59:59",
            "",
            "É",
            "north",
            "2",
            "2.665",
            "0.135",
            "x",
            "!",
        ),
        ("2", "O2", "yesterday", None, None, None, "two", "1e10", "NaN", None, "!"),
    ]
    source = spark.createDataFrame(
        records, ", ".join(f"{name} string" for name in columns)
    )
    conformed = conform_orders(source, row_id="line")
    assert conformed.dtypes == make_df(spark, []).dtypes
    assert sorted(collect_tuples(conformed)) == [
        (
            1,
            " O1",
            date(2024, 1, 5),
            "",
            "É",
            "north",
            2,
            Decimal("2.66"),
            Decimal("0.14"),
            "x",
        ),
        (2, "O2", *[None] * 8),
    ]
    higher_scale = conform_orders(source, row_id="line", scale=3)
    assert higher_scale.orderBy("row_id").first().unit_price == Decimal("2.665")

    with pytest.raises(MissingColumnsError, match="discount"):
        conform_orders(source.drop("Discount"), row_id="line")


def test_doubles_are_rounded_from_shortest_decimal_representation(spark):
    expected = {
        2.675: Decimal("2.68"),
        2.665: Decimal("2.66"),
        -0.005: 0,
        0.005000000000000001: Decimal("0.01"),
        9999999999.994: Decimal("9999999999.99"),
        9999999999.995: None,
        math.inf: None,
    }
    prices = spark.createDataFrame(
        list(enumerate(expected)), "row_id long, unit_price double"
    )
    records = prices.unionByName(
        make_df(spark, []).drop("unit_price"), allowMissingColumns=True
    )
    conformed = conform_orders(records).orderBy("row_id")
    assert [row.unit_price for row in conformed.collect()] == list(expected.values())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    rng = random.Random(1)
    orders = [
        order(
            n,
            order_id=random_special_text(rng),
            product=random_special_text(rng),
            status=random_special_text(rng),
        )
        for n in range(3000)
    ]
    df = make_df(spark, [*orders, dict.fromkeys(RAW_ORDERS.names)]).drop("row_id")
    assert collect_sorted(
        write_dataset(df, f"{tmp_path}/out", file_format)
    ) == collect_sorted(df)


@pytest.mark.parametrize("target", ["my files", "my files/a, b.txt"])
def test_write_dataset_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    unrelated_file = tmp_path / "my files" / "a, b.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(OSError, match="a, b.txt"):
        write_dataset(spark.range(1), f"{tmp_path}/{target}")
    assert unrelated_file.read_text() == "keep"


def test_write_dataset_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        write_dataset(spark.range(1), f"{tmp_path}/out", "xlsx")


def parse_lines(spark, texts):
    lines = [
        {"line_id": n, "file_name": "f", "line_text": text}
        for n, text in enumerate(texts)
    ]
    return parse_order_lines(make_df(spark, lines, "order_file_lines")).orderBy(
        "line_id"
    )


def test_parser_loads_csv_writer_output(spark):
    rng = random.Random(2)
    products = [random_special_text(rng) for _ in range(2000)] + ['a"' * 200_000]
    texts = []
    for product in products:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([product, "", "", product, "", "", "", "", product])
        texts.append(buffer.getvalue().removesuffix("\r\n"))
    assert collect_tuples(
        parse_lines(spark, texts), "outcome", "order_id", "product", "status"
    ) == [("loaded", *[product or None] * 3) for product in products]


def test_parser_classifies_each_line_independently(spark):
    # Synthetic lines, most of them deliberately malformed.
    outcomes = {
        'A,2024-01-01,C1,"Mouse,North,1,1.00,0.10,x': "bad_shape",
        "A,2024-02-29,C1,Mouse,North,-9223372036854775808,-9999999999.99,NaN,x": "loaded",
        "A,2024-01-01,C1,Mouse,North,1,1.00,0.10": "bad_shape",
        'A,2024-01-01,C1,Mo"use,North,1,1.00,0.10,x': "bad_shape",
        "A,2023-02-29,C1,Mouse,North,1,1.00,0.10,x": "bad_value",
        "A,2024-01-01,C1,Mouse,North,9223372036854775808,1.00,0.10,x": "bad_value",
        "A,2024-01-01,C1,Mouse,North,1,1.005,0.10,x": "bad_value",
        "A,2024-01-01,C1,Mouse,North,1,1.00,10,x": "bad_value",
        ",,,,,,,,": "loaded",
    }
    parsed = parse_lines(spark, [None, "", "Order_ID,Order_Date", *outcomes])
    assert dict(collect_tuples(parsed, "line_text", "outcome")) == outcomes


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, configure, as_if_large
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    file_names = ["a b+c%20.csv", "orders.txt", "é.CSV"]
    for name in file_names:
        (tmp_path / name).write_bytes(
            b"".join(b"line %d\r\n" % n for n in range(1, 1001))
        )
    lines = read_file_lines(spark, str(tmp_path))
    assert sorted(collect_tuples(lines, "line_id", "file_name", "line_text")) == [
        (n, name, f"line {n}") for n in range(1, 1001) for name in file_names
    ]


def test_warehouse_partition_sizing_uses_full_record_size(spark, small_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    records = read_warehouse_orders(spark, small_dir).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = Counter(row.task for row in records.collect())
    assert (
        rows_per_partition.total() == read_table(spark, small_dir, "lineitem").count()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4
