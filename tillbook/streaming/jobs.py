"""Streaming jobs. Each takes a streaming DataFrame and returns a writer for `runner.start`.

Sales can arrive years late and are delivered at least once, so no job sets a watermark. Results
are independent of arrival order, batching and restarts. Every sink either commits a batch exactly
once or is idempotent when a batch is replayed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.dates import SECONDS_PER_DAY, seconds_between
from tillbook.mart.publishing import Mart
from tillbook.mart.refresh import FEED_COLUMNS, IncrementalSummary
from tillbook.operators.conform import conform_to_schema
from tillbook.operators.joins import deduplicate_with_counts
from tillbook.quality.gate import PASS_MARK, passes
from tillbook.quality.rules import FACT_RULES, TableRules
from tillbook.quality.scoring import counts_to_scores, rule_counts
from tillbook.sales.star import (
    select_item_categories,
    join_dimension,
    select_sale_dates,
)
from tillbook.scratch import materialize
from tillbook.session import map_concurrently
from tillbook.sources.tables import AppendTable, VersionedTable


def land_feed(feed: DataFrame, lines: AppendTable) -> DataStreamWriter:
    """Deduplicate the feed, add `arrival_date` and append to a table only this job writes to."""
    lines.create_if_absent()
    df = conform_to_schema(
        _drop_redeliveries(feed).select("*", _arrival_date()), lines.schema
    )
    return df.writeStream.format("parquet").option("path", lines.folder)


def maintain_summary(
    feed: DataFrame, items: DataFrame, times: DataFrame, summary: IncrementalSummary
) -> DataStreamWriter:
    """Incrementally update the feed's daily summary, with exact distinct customer counts.

    The streaming query only deduplicates. Each micro-batch is materialized and then joined once to
    dimensions that were deduplicated at startup. The joins run in the caller's session, where
    adaptive query execution can handle skewed keys, which it cannot do in a stateful stream. Only
    the dates affected by the batch are recomputed.
    """
    spark = feed.sparkSession
    deduped_dims = [
        deduplicate_with_counts(select_item_categories(items)),
        deduplicate_with_counts(select_sale_dates(times)),
    ]
    categories_df, dates_df = map_concurrently(spark, materialize, deduped_dims)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lines_df = join_dimension(
            materialize(batch_df, spark), categories_df, "item_key"
        )
        summary.add_lines(join_dimension(lines_df, dates_df, "time_key"))

    return _drop_redeliveries(feed.select(FEED_COLUMNS)).writeStream.foreachBatch(
        process_batch
    )


def maintain_mart(log: DataFrame, mart: Mart) -> DataStreamWriter:
    """Upsert a stream of versioned summary rows into the mart and append them to its load log.

    Ties are broken by the greater measure values, unlike a daily load, which prefers the later
    batch. This makes the mart independent of arrival order and makes batch replays idempotent.
    """
    return log.writeStream.foreachBatch(
        lambda batch_df, _batch_id: mart.upsert(batch_df)
    )


def maintain_day_scores(
    feed: DataFrame,
    scores: VersionedTable,
    rules: TableRules = FACT_RULES,
    pass_mark: float = PASS_MARK,
) -> DataStreamWriter:
    """Score each arrival date against row-level quality rules. A date passes if all scores pass."""

    def evaluate_scores(counts_df: DataFrame) -> DataFrame:
        return (
            counts_to_scores(counts_df, ["arrival_date"])
            .drop("good_rows")
            .withColumn("passed", passes("value", pass_mark))
            .withColumn(
                "day_passed",
                F.bool_and("passed").over(Window.partitionBy("arrival_date")),
            )
        )

    counts_df = (
        _drop_redeliveries(feed).groupBy(_arrival_date()).agg(*rule_counts(feed, rules))
    )
    return _overwrite_after_each_batch(counts_df, scores, evaluate_scores)


def maintain_silences(feed: DataFrame, silences: VersionedTable) -> DataStreamWriter:
    """Track inactivity gaps: periods of more than 24 hours with no records from a store.

    A gap still open at the feed's latest arrival has a null `resumed_at`. A gap cannot fit within
    one day, so the state holds only each store's first and last arrival per day. Duplicates cannot
    change those, and a late record splits or removes the gap it falls in.
    """
    store_days = feed.groupBy("store_key", _arrival_date()).agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_seen_at")
    )
    return _overwrite_after_each_batch(store_days, silences, _find_inactivity_gaps)


def _find_inactivity_gaps(store_days: DataFrame) -> DataFrame:
    store_days = materialize(store_days)
    latest_arrival = store_days.agg(F.max("last_seen_at")).scalar()
    resumed_at = F.lead("first_at").over(
        Window.partitionBy("store_key").orderBy("arrival_date")
    )
    gap_seconds = seconds_between(
        F.col("last_seen_at"), F.coalesce("resumed_at", latest_arrival)
    )
    return (
        store_days.filter(F.isnotnull("store_key"))
        .select("store_key", "last_seen_at", resumed_at.alias("resumed_at"))
        .filter(gap_seconds > SECONDS_PER_DAY)
        .withColumn("silent_seconds", F.floor(gap_seconds).cast("long"))
    )


def _drop_redeliveries(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["feed_id"])


def _arrival_date() -> Column:
    return F.col("arrived_at").cast("date").alias("arrival_date")


def _overwrite_after_each_batch(
    aggregated_df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Overwrite `table` with the full transformed aggregate after each micro-batch.

    Intended for aggregates that grow with the number of dates rather than with stream volume.
    """
    return aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _batch_id: table.replace(transform(batch_df))
    )
