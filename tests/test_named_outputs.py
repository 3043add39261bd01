"""Tests for the side-output tables that queries write to the caller's warehouse."""

from tests.comparison import assert_matches_sql, assert_same_rows
from tillbook.cli import main
from tillbook.quality.queries import dq_row_quarantine
from tillbook.reports.periods import estimate_customers
from tillbook.reports.queries import approx_customer_rollup
from tillbook.sources.queries import csv_item_load


def test_clean_rows_are_saved_unchanged(spark, warehouse, awkward_dir):
    quarantine = dq_row_quarantine(spark, awkward_dir, warehouse)
    clean_sql = """
        SELECT * FROM fct_transactions
        WHERE customer_key || item_key || time_key IS NOT NULL
          AND quantity > 0 AND unit_price > 0 AND total_price > 0
    """
    assert_matches_sql(
        warehouse.saved("clean", "fct_transactions"), clean_sql, awkward_dir
    )
    assert_same_rows(
        warehouse.saved("quarantine", "fct_transactions"), quarantine.collect()
    )


def test_rejected_records_preserve_raw_text(spark, warehouse, awkward_dir):
    loaded_ids = [
        row.record_id for row in csv_item_load(spark, awkward_dir, warehouse).collect()
    ]
    command = (
        f"query csv_record_quarantine --data {awkward_dir} --warehouse {warehouse.root}"
    )
    assert main(command.split()) == 0

    rejected_sql = f"""
        SELECT record_id, raw_text FROM csv_records
        WHERE table_name = 'dim_item' AND record_no > 1 AND record_id NOT IN {tuple(loaded_ids)}
    """
    for name in ("dim_item", "csv_records"):
        stored = warehouse.saved("quarantine", name).filter("table_name = 'dim_item'")
        assert not stored.isEmpty()
        assert_matches_sql(
            stored.select("record_id", "raw_text"), rejected_sql, awkward_dir
        )


def test_stored_sketches_reproduce_estimates(spark, warehouse, small_dir):
    estimates = approx_customer_rollup(spark, small_dir, warehouse).collect()
    assert_same_rows(
        estimate_customers(warehouse.saved("reports", "customer_sketches")), estimates
    )
