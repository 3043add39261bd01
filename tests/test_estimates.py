"""Tests comparing approximate reports with exact results."""

from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.comparison import connect
from tillbook.plain_sql import get_statement
from tillbook.reports import periods, queries


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_merged_sketches_estimate_distinct_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect(data_dir).sql(f"""
        SELECT level, date_trunc(level, transaction_date)::DATE, item_category,
               count(DISTINCT customer_key)
        FROM ({get_statement("joined_lines")}), unnest(['week', 'month', 'year']) levels (level)
        WHERE transaction_date IS NOT NULL AND customer_key IS NOT NULL
        GROUP BY ALL
    """)
    result = queries.approx_customer_rollup(spark, data_dir)
    estimates = {row[:3]: row[3] for row in result.collect()}
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.03
    )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    line_items = spark.range(500_000).select(
        F.lit("2023-05-01").cast("date").alias("transaction_date"),
        F.lit("Tea").alias("item_category"),
        F.col("id").cast("string").alias("customer_key"),
    )
    sketches = periods.customer_sketches(line_items)
    assert len(sketches.first().sketch) < 17_000
    estimate = periods.estimate_customers(sketches, ["year"]).first().customers
    assert estimate == pytest.approx(500_000, rel=0.03)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_basket_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    baskets = connect(data_dir).sql("""
        SELECT store_key, list(value ORDER BY value)
        FROM (
            SELECT store_key, sum(total_price) AS value FROM fct_transactions
            WHERE customer_key || time_key || store_key IS NOT NULL AND total_price IS NOT NULL
            GROUP BY customer_key, time_key, store_key
        )
        GROUP BY store_key
    """)
    values_by_store = dict(baskets.fetchall())

    for store, count, *estimates in queries.approx_basket_quantiles(
        spark, data_dir
    ).collect():
        values = values_by_store.pop(store)
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = ceil((quantile + 0.005) * count)
            assert estimate in values[min_rank - 1 : max_rank]
    assert not values_by_store
