"""Tests for restoring CSV backups from raw records and files. Malformed records are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparison import assert_same_rows
from tillbook.plans.restore import restore_files, restore_records
from tillbook.schemas import SOURCE_SCHEMAS
from tillbook.session import create_small_dataframe
from tillbook.sources.csv_files import read_backup, write_backup
from tillbook.sources.csv_records import validate_records, split_fields

HEADER = "key,type,bank\n"


def test_split_fields_preserves_exact_field_text(spark):
    expected = [
        ("", [None]),
        ('a,,"", b ,', ["a", None, "", " b ", None]),
        (
            '"x,y","say ""hi""","two\nlines",back\\',
            ["x,y", 'say "hi"', "two\nlines", "back\\"],
        ),
        ('""""', ['"']),
        ('a,"open', None),
        ('mid"dle,b', None),
        ('"closed" ,b', None),
        ('"closed"\n', None),
    ]
    records = create_small_dataframe(
        spark, [row[:1] for row in expected], "text string"
    )
    assert_same_rows(records.select("text", split_fields(F.col("text"))), expected)


def test_split_fields_handles_long_quoted_fields(spark):
    record = F.concat(F.lit('"'), F.repeat(F.lit('a""'), 200_000), F.lit('",b'))
    assert spark.range(1).select(split_fields(record)).first()[0] == [
        'a"' * 200_000,
        "b",
    ]


def test_invalid_records_get_first_matching_rejection_reason(spark):
    long_text = "x" * 51
    expected = [
        ("dim_item", f'{long_text},"open', "quoting"),
        ("dim_item", f"{long_text},,,1x,,,,", "field_count"),
        ("dim_item", f"{long_text},,,1x,,,", "number"),
        ("dim_item", f"{long_text},,,1.5,,,", "length"),
        ("dim_item", 'k,,,"",,,', "number"),
        ("dim_item", "k,,,1e39,,,", "number"),
        ("dim_item", 'k,,,"-.5e1",,,', None),
        ("dim_time", "k,,2147483648,,,,,", "number"),
        ("dim_time", "k,,1.0,,,,,", "number"),
        ("dim_time", "k,,-2147483648,+1,,,,", None),
        ("dim_customer", f"k,{'😀' * 50},{long_text},{long_text}", None),
    ]
    rows = [(name, text, 2) for name, text, _ in expected] + [("unknown", '"', 2)]
    validated_df = validate_records(
        table(spark, "csv_records", "table_name raw_text record_no", rows)
    )
    assert_same_rows(validated_df.select("table_name", "raw_text", "reason"), expected)


def test_invalid_record_rejects_only_its_own_file(spark, warehouse):
    rows = [
        ("dim_time", "a.csv", 1, 'headers "are not judged'),
        ("dim_time", "a.csv", 2, 'T1,"",9,1,,5,Q2,2023'),
        ("dim_time", "a.csv", 3, 'T1,"",9,1,,5,Q2,2023'),
        ("dim_time", "b.csv", 2, "T2,,9,1,,5,Q2,2023"),
        ("dim_time", "b.csv", 3, "T3"),
        ("dim_payment", "b.csv", 2, "P1,cash,None"),
        ("dim_store", "header.csv", 1, "key"),
    ]
    records = table(
        spark, "csv_records", "table_name file_name record_no raw_text", rows
    )

    assert_same_rows(
        restore_records(records, warehouse),
        [
            ("dim_time", "a.csv", 2, 0, 2, 2, 2, 2 * (9 + 1 + 5 + 2023)),
            ("dim_time", "b.csv", 2, 1, 0, 0, 0, 0),
            ("dim_payment", "b.csv", 1, 0, 1, 0, 0, 0),
            ("dim_store", "header.csv", 0, 0, 0, 0, 0, 0),
        ],
    )
    restore_records(records, warehouse)
    expected = {
        "dim_time": [("T1", "", 9, 1, None, 5, "Q2", 2023)] * 2,
        "dim_payment": [("P1", "cash", "None")],
    }
    for name in SOURCE_SCHEMAS:
        assert_same_rows(warehouse.source_table(name).read(), expected.get(name, []))


def test_backup_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " pad ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "back\\",
        "None",
        "#1",
        "é😀",
        '""',
    ]
    prices = [None, 0.1, -0.0, float("nan"), float("inf")]
    rows = [(text, text, price, text) for text in texts for price in prices]
    items = table(spark, "dim_item", "item_key desc unit_price unit", rows)
    write_backup(items, str(tmp_path / "backup"))
    assert_same_rows(
        read_backup(spark, str(tmp_path / "backup"), items.schema), items.collect()
    )


@pytest.mark.parametrize(
    "bad_record", ["P2,card", "P2,card,A,B", f"P2,card,{'x' * 51}"]
)
def test_invalid_backup_loads_no_rows_and_does_not_block_other_tables(
    warehouse, tmp_path, bad_record
):
    (tmp_path / "dim_payment").write_text(f"{HEADER}P1,cash,\n{bad_record}\n")
    (tmp_path / "dim_store").write_text('"A","B","C","D"\r\nS1,"",,"a, b"\r\n')
    backups = {name: str(tmp_path / name) for name in ("dim_payment", "dim_store")}

    with pytest.raises((PySparkException, Py4JJavaError)):
        restore_files(backups, warehouse)
    assert warehouse.source_table("dim_payment").read().count() == 0
    assert_same_rows(
        warehouse.source_table("dim_store").read(), [("S1", "", None, "a, b")]
    )

    (tmp_path / "dim_payment").write_text(f"{HEADER}P1,cash,\n")
    restore_files(backups, warehouse)
    assert [warehouse.source_table(name).read().count() for name in backups] == [1, 1]


@pytest.mark.parametrize("number", ["1f", "1e99"])
def test_file_and_record_restores_reject_malformed_numbers(
    spark, warehouse, tmp_path, number
):
    record = f"I1,,,{number},,,"
    (tmp_path / "dim_item").write_text(f"{HEADER}{record}\n")
    with pytest.raises(PySparkException, match="unit_price holds a malformed number"):
        restore_files({"dim_item": str(tmp_path / "dim_item")}, warehouse)
    rows = [("dim_item", 2, record)]
    restore_records(
        table(spark, "csv_records", "table_name record_no raw_text", rows), warehouse
    )
    assert warehouse.source_table("dim_item").read().isEmpty()
