"""Predict missing item categories from item names.

Each word votes for its most frequent category, weighted by its purity: the share of its
occurrences in that category. Brands and adjectives occur across categories and get low weights, so
nouns dominate. With a few hundred labelled items this is far more accurate than naive Bayes, which
is misled by those uninformative words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null
from tillbook.functions.text import clean_category, fold_ascii
from tillbook.operators.joins import join_null_safe
from tillbook.scratch import materialize

HOLDOUT_KEY_SUFFIXES = ("0", "5")
# Pseudocount of other-category occurrences added to every word, to down-weight rare words.
_VOTE_SMOOTHING = 2
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def classify_items(items: DataFrame) -> DataFrame:
    """Return each distinct named item with its `known_category`, `role` and `predicted_category`.

    The model is fitted on the 'train' rows. Labelled items with a holdout key are 'test' rows,
    used to estimate the accuracy of the predictions for the 'unlabelled' rows.
    """
    role = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.right("item_key", F.lit(1)).isin(*HOLDOUT_KEY_SUFFIXES), "test")
        .otherwise("train")
    )
    known_category = F.nullif(clean_category("desc"), F.lit("")).alias("known_category")
    dataset = materialize(
        items.filter(all_not_null("item_key", "item_name"))
        .select("item_key", "item_name", known_category)
        .distinct()
        .withColumns({"role": role, "name": fold_ascii("item_name")})
    )
    train_df = dataset.filter(F.col("role") == "train").select(
        "name", F.col("known_category").alias("category")
    )
    majority_category = (
        train_df.groupBy("category").count().agg(_best_category("count")).scalar()
    )
    predictions = _predict_categories(
        dataset.select("name").distinct(), _compute_word_votes(train_df)
    )
    return (
        join_null_safe(dataset, predictions, ["name"])
        .withColumn("predicted_category", F.coalesce("category", majority_category))
        .drop("name", "category")
    )


def _compute_word_votes(train_df: DataFrame) -> DataFrame:
    purity = F.max("count") / (F.sum("count") + _VOTE_SMOOTHING)
    # Decimal sums are order-independent, which keeps ties deterministic.
    weight = F.pow(purity, 2).cast("decimal(8, 7)")
    return (
        train_df.select(_tokenize_name(), "category")
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(_best_category("count"), weight.alias("weight"))
    )


def _predict_categories(names: DataFrame, votes: DataFrame) -> DataFrame:
    return (
        join_null_safe(names.select("name", _tokenize_name()), votes, ["word"], "inner")
        .groupBy("name", "category")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("name")
        .agg(_best_category("votes"))
    )


def _tokenize_name() -> Column:
    return F.explode(
        F.array_distinct(F.regexp_extract_all("name", F.lit(_WORD_PATTERN), 0))
    ).alias("word")


def _best_category(score_col: str) -> Column:
    return F.max(F.struct(score_col, "category"))["category"].alias("category")
