"""Declared columns and keys of the source tables and of the tables that the jobs write."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()


def table_schema(**columns: DataType) -> StructType:
    """A schema of nullable columns. Unlike DDL text, it can be built without a session."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACT_TABLE = "fct_transactions"

# The six source tables, with columns in the order of their CSV backups. The source enforces no
# constraint: any value may be null, any key may repeat and any fact key may match nothing.
SOURCE_SCHEMAS = {
    FACT_TABLE: table_schema(
        payment_key=_TEXT,
        customer_key=_TEXT,
        time_key=_TEXT,
        item_key=_TEXT,
        store_key=_TEXT,
        quantity=_INT,
        unit=_TEXT,
        unit_price=_INT,
        total_price=_INT,
    ),
    "dim_item": table_schema(
        item_key=_TEXT,
        item_name=_TEXT,
        desc=_TEXT,
        unit_price=FloatType(),
        man_country=_TEXT,
        supplier=_TEXT,
        unit=_TEXT,
    ),
    "dim_time": table_schema(
        time_key=_TEXT,
        date=_TEXT,
        hour=_INT,
        day=_INT,
        week=_TEXT,
        month=_INT,
        quarter=_TEXT,
        year=_INT,
    ),
    "dim_customer": table_schema(
        customer_key=_TEXT, name=_TEXT, contact_no=_TEXT, nid=_TEXT
    ),
    "dim_payment": table_schema(payment_key=_TEXT, trans_type=_TEXT, bank_name=_TEXT),
    "dim_store": table_schema(
        store_key=_TEXT, division=_TEXT, district=_TEXT, upazila=_TEXT
    ),
}
FACT_COLUMNS = tuple(SOURCE_SCHEMAS[FACT_TABLE].names)

# Each dimension's key; the facts refer to it by a column of the same name.
DIMENSION_KEYS = {
    "dim_item": "item_key",
    "dim_time": "time_key",
    "dim_customer": "customer_key",
    "dim_payment": "payment_key",
    "dim_store": "store_key",
}

# The columns on which a parallel read from a database splits each table. The facts name several,
# so that one very common till time cannot unbalance the shares.
SPLIT_COLUMNS = {
    FACT_TABLE: ("time_key", "item_key", "customer_key"),
    **{table: (key,) for table, key in DIMENSION_KEYS.items()},
}

# The source's text columns hold this many characters, except for the two without a limit.
MAX_TEXT_LENGTH = 50
UNLIMITED_TEXT_COLUMNS = ("contact_no", "nid")

# Sale lines as they arrive. Rows with the same feed_id are identical redeliveries.
FEED_SCHEMA = StructType(
    [
        *table_schema(feed_id=LongType(), arrived_at=TimestampNTZType()),
        *SOURCE_SCHEMAS[FACT_TABLE],
    ]
)

SUMMARY_TABLE = "daily_transaction_summary"
SUMMARY_KEY = ("transaction_date", "item_category")
SUMMARY_MEASURES = (
    "total_transaction_value",
    "total_goods_sold",
    "count_transacting_customer",
)
SUMMARY_SCHEMA = table_schema(
    transaction_date=DateType(),
    item_category=_TEXT,
    **dict.fromkeys(SUMMARY_MEASURES, LongType())
)

# The summary in the types of the reporting target, which are narrower than the computed ones.
TARGET_SCHEMA = table_schema(
    transaction_date=DateType(),
    item_category=_TEXT,
    total_transaction_value=DoubleType(),
    total_goods_sold=_INT,
    count_transacting_customer=_INT,
)

# The load log and the mart add a version to each row: its load time in epoch seconds.
VERSION_COLUMN = "updated_at"
MART_SCHEMA = StructType([*TARGET_SCHEMA, StructField(VERSION_COLUMN, LongType())])

# As stored, a row also has the number of its load. In the log, a repair adds one entry that holds
# nothing but its number and the range of dates in which it voids all earlier loads.
LOAD_NO_COLUMN = "load_no"
NUMBERED_MART_SCHEMA = StructType([*MART_SCHEMA, StructField(LOAD_NO_COLUMN, _INT)])
LOG_SCHEMA = StructType(
    [*NUMBERED_MART_SCHEMA, *table_schema(voids_from=DateType(), voids_to=DateType())]
)

SCORE_SCHEMA = table_schema(table_name=_TEXT, metric=_TEXT, value=DoubleType())
HISTORY_KEY = ("dag_id", "table_name", "processed_at")
HISTORY_SCHEMA = StructType(
    [
        StructField("dag_id", _TEXT),
        *SCORE_SCHEMA,
        StructField("processed_at", TimestampNTZType()),
    ]
)
