"""Small tables sampled from edge-case values: nulls, NaN, ties, extremes and unusual strings.

All values, including the names, phone numbers and malformed CSV records, are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import SCHEMAS
from tillbook.schemas import SOURCE_SCHEMAS

NAN = float("nan")
INFINITY = float("inf")
INT_MAX = 2**31 - 1
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
ASTRAL = "\U0001f600"
HIGH = "\N{REPLACEMENT CHARACTER}"

EDGE_CASE_LABELS = [
    *["Tea", "a. Tea", "Tea ", "Bath - Soap", "Bath Soap", "Toys"] * 4,
    *[None, "", " ", "to go", "a. b. c", "A. Upper", "\tTea", "x - - y", ASTRAL, HIGH],
]
CSV_TEXTS = [
    *["k", "", '""', '"a,b"', '"say ""hi"""', '"two\nlines"', " pad ", "back\\", "None"]
    * 6,
    *[ASTRAL * 50, "x" * 51, '"open', 'mid"dle', '"closed" ', ' "late"'],
]
CSV_NUMBERS = [
    *["1", "-2", "+3", '"4"', "", "007", str(INT_MAX)] * 8,
    *['""', " 5", "5\n", "1.5", "1e3", "1e40", "NaN", "1f", ".", "-", str(INT_MAX + 1)],
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables. The source tables only just pass the data quality gate."""
    rng = random.Random(seed)

    def sample_rows(count: int, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def make_key_pool(prefix: str, count: int) -> list:
        regular_keys = [f"{prefix}{i}" for i in range(count)]
        edge_case_keys = [None, "", f" {prefix.lower()}1", ASTRAL, HIGH]
        return [*regular_keys * 3, *[f"{prefix}0"] * count, *edge_case_keys]

    def make_dimension(
        key_col: str, prefix: str, count: int, **pools: list
    ) -> list[dict]:
        keys = [f"{prefix}{i}" for i in (*range(count - 1), 0, 2, 2)] + [None, "", HIGH]
        rows = [{key_col: key, **sample_rows(1, **pools)[0]} for key in keys]
        return [*rows, rows[1]]

    def make_amount_pool(*valid_amounts: int) -> list:
        return [*valid_amounts * (60 // len(valid_amounts)), None, 0, -valid_amounts[0]]

    fact_pools = {
        "payment_key": make_key_pool("P", 5),
        "customer_key": make_key_pool("C", 8),
        "time_key": make_key_pool("T", 40),
        "item_key": make_key_pool("I", 30),
        "store_key": make_key_pool("S", 4),
        "quantity": make_amount_pool(1, 2, 3),
        "unit": ["box", "box ", " ", '"a", b', "two\r\nlines\n", "\tback\\", None],
        "unit_price": [*make_amount_pool(8, 10, 12), INT_MAX],
        "total_price": [*make_amount_pool(8, 10, 24), INT_MAX],
    }
    item_pools = {
        "item_name": [
            *["Green Tea", "GREEN TEA", "Mild Soap", "Toy Car"] * 8,
            "",
            "?",
            None,
        ],
        "desc": EDGE_CASE_LABELS,
        "unit_price": [*[10.0, 12.5] * 25, None, NAN, INFINITY, 0.0, -0.0],
        "man_country": ["Ruria", " ruria", "ÉLAND", "éland", None],
        "supplier": ["One", "one", None],
        "unit": ["box"],
    }
    snapshot_pools = {
        name: [pool[0]] * 4 * len(pool) + pool for name, pool in item_pools.items()
    }
    # Daylight saving time started at 02:00 on this date in the test session's time zone.
    before_dst_start = datetime(2023, 3, 12, 1, 55)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        before_dst_start + timedelta(days=days, seconds=seconds) + micros * microsecond
        for days in (*range(-3, 9), 30, 295, 296)
        for seconds in (0, 300, 600, 79_400, 79_600)
        for micros in (0, 1)
    ]

    facts = sample_rows(1500, **fact_pools)
    feed = sample_rows(60, arrived_at=timestamps, **fact_pools)
    feed = [{"feed_id": feed_id, **row} for feed_id, row in enumerate(feed)]
    return {
        "fct_transactions": facts + facts[:20] + facts[:5],
        "dim_item": make_dimension("item_key", "I", 30, **item_pools),
        "dim_time": make_dimension(
            "time_key",
            "T",
            40,
            date=[
                "01-03-2023 09:00",
                "30-02-2023 09:00",
                "01-03-2023 24:00",
                "01-03-2023 09:00\n",
            ],
            hour=[0, 9, 9, 23, 24, None],
            day=[1, 1, 8, 8, 15, 22, 29, 31, None],
            week=["W01"],
            month=[2, 3, 3, 3, 4, 11, 13],
            quarter=["Q1", "q1", None],
            year=[*[2022, 2023, 2023] * 4, 0, 1, 9999, 10_000],
        ),
        "dim_customer": make_dimension(
            "customer_key",
            "C",
            25,
            name=["Ann", "", None],
            contact_no=[*(f"+{i}-5" for i in range(25)), "000", "None", None],
            nid=[*(f"{i}5" for i in range(25)), "", None],
        ),
        "dim_payment": make_dimension(
            "payment_key",
            "P",
            5,
            trans_type=["cash", " CARD ", "mobile", "", None],
            bank_name=[""],
        ),
        "dim_store": make_dimension(
            "store_key",
            "S",
            4,
            division=["N", None],
            district=["A", "a", None],
            upazila=["A", None],
        ),
        "transaction_feed": rng.sample(feed + feed[:10], 70),
        "item_snapshots": sample_rows(
            150,
            run_date=[
                date(2022, 3, 1),
                date(2022, 3, 8),
                date(2023, 3, 1),
                date(2023, 4, 2),
            ],
            item_key=make_key_pool("I", 30),
            **snapshot_pools,
        ),
        "summary_load_log": sample_rows(
            400,
            transaction_date=[
                None,
                date(2022, 10, 1),
                date(2023, 3, 1),
                date(2023, 6, 1),
            ],
            item_category=[None, "", "Tea", "tea", "Toys"],
            total_transaction_value=[*[1.0] * 12, 2.5, None, NAN],
            total_goods_sold=[*[1] * 8, INT_MAX, None],
            count_transacting_customer=[*[1] * 8, 2],
            updated_at=[
                *[-1, 1_640_995_199, 1_640_995_200, 1_680_000_000, 1_680_000_001] * 8,
                *[1_704_067_200] * 4,
                2**40,
            ],
        ),
        "dq_metrics": sample_rows(
            500,
            dag_id=["dag_daily_transaction_summary", "other"],
            table_name=["dim_item"],
            metric=["dim_item_null_desc", "dim_item_schema_validity"],
            value=[100.0, 100.0, 95.0, 90.0, 89.999, 10.0, NAN, INFINITY],
            processed_at=[*timestamps, datetime(2024, 1, 1)],
        ),
        "csv_records": _generate_csv_records(rng),
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def _generate_csv_records(rng: random.Random) -> list[dict]:
    records = []
    for name, schema in {
        **SOURCE_SCHEMAS,
        "unknown": SOURCE_SCHEMAS["dim_store"],
    }.items():
        pools = [
            CSV_TEXTS if "string" in field.simpleString() else CSV_NUMBERS
            for field in schema
        ]
        for file_no, num_records in enumerate((1, 2, 2, 3, 3, 60)):
            for record_no in range(1, num_records + 1):
                fields = [rng.choice(pool) for pool in pools] + [""]
                num_fields = len(pools) + rng.choice([0] * 30 + [-1, 1])
                records.append(
                    {
                        "record_id": len(records),
                        "file_name": f"{file_no}.csv",
                        "table_name": name,
                        "record_no": record_no,
                        "raw_text": ",".join(fields[:num_fields]),
                    }
                )
    return records
