"""Tests for model accuracy on held-out data and for leakage from that data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import pandas as pd
import pytest

from tests.builders import star, table
from tests.comparison import assert_same_rows, connect
from tillbook.models import queries
from tillbook.models.anomalies import find_anomalous_lines
from tillbook.models.categories import classify_items
from tillbook.models.churn import predict_churn
from tillbook.models.demand import forecast_units
from tillbook.models.recommendations import recommend
from tillbook.models.segments import segment_customers
from tillbook.plain_sql import get_statement
from tillbook.session import create_small_dataframe
from tillbook.sources.parquet import read_tables


def query_lines(data_dir, columns, condition, source="joined_lines"):
    sql = f"SELECT {columns} FROM ({get_statement(source)}) WHERE {condition}"
    return connect(data_dir).sql(sql).fetchall()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    units = Counter()
    columns = "item_category, transaction_date, quantity"
    for category, day, quantity in query_lines(
        medium_dir, columns, "quantity IS NOT NULL"
    ):
        units[category, day] += quantity

    result = queries.category_demand_forecast(spark, medium_dir)
    error = naive_error = 0
    for category, day, actual, forecast in result.collect():
        assert actual == units[category, day] and forecast >= 0
        weeks_ahead = (day - queries.FORECAST_START).days // 7 + 1
        error += abs(forecast - actual)
        naive_error += abs(units[category, day - timedelta(weeks=weeks_ahead)] - actual)
    assert error < 0.9 * naive_error


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    start = date(2023, 12, 6)
    weekly_pattern = [5, 0, 0, 1, 2, 30, 40]
    past = [
        (start + timedelta(day), "Tea", weekly_pattern[day % 7])
        for day in range(-700, 0)
    ]
    future = [(start, "Tea", 10**6), (start, "New", 1)]
    schema = "transaction_date date, item_category string, units int"
    daily_units = create_small_dataframe(spark, past + future, schema)
    expected = [
        ("Tea", start + timedelta(day), float(weekly_pattern[day % 7]))
        for day in range(14)
    ]
    assert_same_rows(forecast_units(daily_units, start, weeks=2), expected)


def test_classifier_meets_accuracy_threshold_on_held_out_items(spark, medium_dir):
    test_rows = (
        queries.item_category_classifier(spark, medium_dir)
        .where("role = 'test'")
        .collect()
    )
    assert sum(
        row.predicted_category == row.known_category for row in test_rows
    ) > 0.8 * len(test_rows)


def test_classifier_learns_only_from_training_rows_and_ignores_case(spark):
    expected = [
        ("1", "Fine Leaves", "Tea", "train", "Tea"),
        ("2", "Plain Leaves", "Tea", "train", "Tea"),
        ("3", "Fine Lather", "Soap", "train", "Soap"),
        ("5", "PLAIN LATHER, FINE LATHER", "Toys", "test", "Tea"),
        ("6", "lather", None, "unlabelled", "Soap"),
        ("7", "LATHER", None, "unlabelled", "Soap"),
        ("8", "?", None, "unlabelled", "Tea"),
    ]
    items = table(
        spark, "dim_item", "item_key item_name desc", [row[:3] for row in expected] * 2
    )
    assert_same_rows(classify_items(items), expected)


def test_segmentation_explains_variance_and_writes_mean_profiles(
    spark, medium_dir, tmp_path
):
    profiles_dir = str(tmp_path / "profiles")
    segments = queries.customer_segments(spark, medium_dir, profiles_dir)
    result = segments.toPandas().set_index("customer_key")

    columns = f"customer_key, ({get_statement('cleaned_label')}) AS category"
    lines = query_lines(
        medium_dir, columns, "customer_key || category NOT NULL", "facts_with_items"
    )
    counts = pd.crosstab(*map(pd.Series, zip(*lines, strict=True)))
    assert result.row_count.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(result.row_count, axis=0)
    by_segment = profiles.groupby(result.segment)
    within_segment_sse = (
        ((profiles - by_segment.transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        within_segment_sse < 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert set(result.segment) == set(range(8))

    saved_means = (
        pd.read_parquet(profiles_dir).set_index(["segment", "item_category"]).mean_share
    )
    means = by_segment.mean().stack()
    assert saved_means.to_dict() == pytest.approx(means[means > 0].to_dict())


@pytest.mark.parametrize("customers", [["ann"], ["ann", "bob", "bob"]], ids=len)
def test_identical_profiles_share_segment_with_few_customers(spark, customers):
    facts, items, _ = star(
        spark, [(customer, "I1", "T1", 1) for customer in customers]
    ).values()
    assignments = segment_customers(facts, items).customers
    assert_same_rows(
        assignments, [(*customer, 0) for customer in Counter(customers).items()]
    )


def get_segments_for_baskets(spark, baskets):
    """Map each customer to a segment, given one purchase per category ID in their basket."""
    purchases = [
        (name, str(category))
        for name, categories in baskets.items()
        for category in categories
    ]
    facts = table(spark, "fct_transactions", "customer_key item_key", purchases)
    items = table(
        spark, "dim_item", "item_key desc", list({(key, key) for _, key in purchases})
    )
    return dict(segment_customers(facts, items).customers.drop("row_count").collect())


def test_rare_categories_separate_customers_at_high_cardinality(spark):
    baskets = {f"broad {i}": range(256) for i in range(3)}
    segments = get_segments_for_baskets(
        spark, baskets | {"ann": [256], "amy": [256], "bob": [257], "bo": [257]}
    )
    assert segments["ann"] == segments["amy"] != segments["bob"] == segments["bo"]


def test_two_customers_over_thirty_categories_get_two_segments(spark):
    assert sorted(
        get_segments_for_baskets(spark, {"ann": range(30), "bob": [0]}).values()
    ) == [0, 1]


def test_churn_scores_meet_auc_threshold_without_label_leakage(spark, medium_dir):
    scores = queries.customer_churn_scores(spark, medium_dir)
    result = scores.toPandas()
    n_churned = result.churned.sum()
    n_retained = (~result.churned).sum()
    rank_sum = result.churn_score.rank()[result.churned].sum()
    assert (rank_sum - n_churned * (n_churned + 1) / 2) / (
        n_churned * n_retained
    ) > 0.85
    assert result.churn_score.between(0, 1).all()

    facts, times = read_tables(spark, medium_dir, "fct_transactions", "dim_time")
    pre_cutoff_scores = predict_churn(
        facts, times.where("year * 100 + month < 202310"), date(2023, 10, 1)
    )
    assert_same_rows(
        pre_cutoff_scores.drop("churned"), scores.drop("churned").collect()
    )


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, medium_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    condition = "quantity > 0 AND customer_key || item_key || transaction_date NOT NULL"
    purchases = query_lines(
        medium_dir, "customer_key, item_key, transaction_date", condition
    )
    for customer, item, day in purchases:
        (train if day < queries.LAST_QUARTER_START else holdout)[customer].add(item)
    buyer_counts = Counter(item for items in train.values() for item in items)
    by_popularity = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recommendations = defaultdict(list)
    for row in sorted(queries.item_recommendations(spark, medium_dir).collect()):
        recommendations[row.customer_key].append(row)
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        rows = recommendations.pop(customer, [])
        items = {row.item_key for row in rows}
        baseline = set(
            islice((item for item in by_popularity if item not in purchased), 10)
        )
        assert len(items) == len(baseline) and items <= buyer_counts.keys() - purchased
        assert [row.position for row in rows] == list(range(1, len(baseline) + 1))
        assert rows == sorted(rows, key=lambda row: -row.score)
        hits += len(items & holdout[customer])
        baseline_hits += len(baseline & holdout[customer])
    assert not recommendations and hits > 1.3 * baseline_hits


def test_recommends_remaining_items_when_most_are_already_purchased(spark):
    rows = [("ann", f"I{item}") for item in range(30)] + [
        ("bob", f"I{item}") for item in range(32)
    ]
    result = recommend(table(spark, "fct_transactions", "customer_key item_key", rows))
    assert_same_rows(result.drop("score"), [("ann", 1, "I30"), ("ann", 2, "I31")])


def test_recommends_by_preference_over_popularity_without_basket_cooccurrence(spark):
    rows = [
        (f"{category} {customer}", f"{category} {item}", f"visit {item}")
        for category, n_customers in (("tea", 14), ("toys", 42))
        for customer in range(n_customers)
        for item in range(14)
        if item != customer % 14
    ]
    purchases = table(spark, "fct_transactions", "customer_key item_key time_key", rows)
    result = recommend(purchases, count=1, tastes=2).where("customer_key LIKE 'tea%'")
    assert_same_rows(
        result.drop("score"), [(f"tea {n}", 1, f"tea {n}") for n in range(14)]
    )


def test_detects_injected_anomalies_and_excludes_rule_violations(spark):
    def make_line(item, time, quantity, price):
        return item, time, quantity, price, quantity * price

    normal = [make_line("tea", "noon", 2, 10), make_line("nails", "noon", 100, 1)]
    normal.append(make_line("unlisted", "noon", 1, 7))
    anomalies = {
        make_line("tea", "noon", 2, 90): "price",
        make_line("unlisted", "noon", 1, 700): "price",
        make_line("tea", "noon", 900, 10): "quantity",
        make_line("tea", "night", 2, 10): "hour",
    }
    rule_violations = [make_line("tea", "noon", -900, 10), ("tea", "night", 2, 10, 21)]
    columns = "item_key time_key quantity unit_price total_price"
    detected = find_anomalous_lines(
        table(
            spark,
            "fct_transactions",
            columns,
            [*normal * 300, *anomalies, *rule_violations],
        ),
        table(
            spark,
            "dim_item",
            "item_key unit_price",
            [("tea", 10.0), ("nails", 1.0)] * 2,
        ),
        table(spark, "dim_time", "time_key hour", [("noon", 12), ("night", 3)]),
    )
    assert_same_rows(
        detected.select(*columns.split(), "reason", "copies"),
        [(*row, reason, 1) for row, reason in anomalies.items()],
    )
    scores = [row.score for row in detected.orderBy("position").collect()]
    assert scores == sorted(scores, reverse=True)
