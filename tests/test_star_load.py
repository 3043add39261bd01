"""Tests for star schema loads: dimension members, stable surrogate keys and idempotency."""

from tests.builders import table
from tests.comparison import assert_query_matches, assert_same_rows
from tillbook.plain_sql import get_statement
from tillbook.plans.queries import warehouse_star_load
from tillbook.plans.star_load import StarSchema


def test_dimension_members_and_sales_match_reference_sql(
    spark, small_dir, awkward_dir, empty_dir
):
    def load_members_without_ids(spark, data_dir):
        members = warehouse_star_load(spark, data_dir)
        ids = members.select("dimension", "member_id").collect()
        assert len(set(ids)) == len(ids) and all(member_id for _, member_id in ids)
        return members.drop("member_id")

    data_dirs = [small_dir, awkward_dir, empty_dir]
    assert_query_matches(
        spark, load_members_without_ids, get_statement("star_members"), data_dirs
    )


def test_load_preserves_ids_backfills_late_arriving_members_and_is_idempotent(
    spark, warehouse
):
    star = StarSchema(warehouse)
    facts = table(
        spark, "fct_transactions", "item_key", [("late",), ("late",), (None,)]
    )
    feed = table(
        spark, "transaction_feed", "feed_id item_key", [(1, "early"), (1, "early")]
    )
    items = table(spark, "dim_item", "item_key desc", [("late", "Tea")] * 2)
    for _ in range(2):
        star.load(1, facts, {})
        star.load(2, feed, {"dim_item": items})

    assert_same_rows(
        star.dimension("dim_item").read()[
            "member_id", "item_key", "origin", "first_load", "desc"
        ],
        [
            (1, None, "unknown", 1, None),
            (2, "late", "source", 1, "Tea"),
            (3, "early", "inferred", 2, None),
        ],
    )
    assert_same_rows(star.facts.read().select("item_id"), [(1,), (2,), (2,), (3,)])
