"""Point-in-time mart snapshots and per-key change history, derived from the versioned load log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    epoch_seconds,
    month_index,
)
from tillbook.operators.running import (
    chunk_if_needed,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tillbook.operators.versioning import get_latest_per_key
from tillbook.schemas import SUMMARY_KEY, SUMMARY_MEASURES, VERSION_COLUMN


def totals_at_month_starts(
    log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the mart's category totals as of each month start from `start_date` to `end_date`.

    Each cutoff uses the latest row per key loaded strictly before midnight UTC on that date. The
    log is scanned once rather than once per cutoff: each key's last load of a month is exploded
    across the cutoffs until the key is loaded again.
    """
    if start_date.day != 1 or end_date.day != 1 or start_date > end_date:
        raise ValueError("the cutoffs must be first days of months, in order")
    last_cutoff_index = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )

    loaded_at = F.greatest(F.col(VERSION_COLUMN), F.lit(epoch_seconds(start_date) - 1))
    load_date = F.date_from_unix_date(F.floor(loaded_at / SECONDS_PER_DAY))
    visible_rows = log.filter(
        F.col(VERSION_COLUMN) < epoch_seconds(end_date)
    ).withColumn("since", month_index(load_date) + 1 - month_index(F.lit(start_date)))
    key_window = Window.partitionBy(*SUMMARY_KEY).orderBy("since")
    return (
        get_latest_per_key(visible_rows, [*SUMMARY_KEY, "since"], VERSION_COLUMN)
        .withColumn(
            "until", F.lead("since", default=last_cutoff_index + 1).over(key_window) - 1
        )
        .withColumn("cutoff", F.explode(F.sequence("since", "until")))
        .groupBy(
            F.add_months(F.lit(start_date), "cutoff").alias("cutoff_date"),
            "item_category",
        )
        .agg(
            F.count("*").alias("mart_rows"),
            F.sum("total_transaction_value").alias("revenue"),
            F.sum("total_goods_sold").alias("units"),
        )
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Keep only the versions that changed a key's measures.

    Each gets a `revision` number and a `superseded_at` version. Point-in-time lookups on the
    result return the same measures as on the full log. If a key is reloaded very often, versions
    are processed in weekly chunks so that the skewed key does not overload a single task.
    """
    version = F.col(VERSION_COLUMN)
    load_week = chunk_if_needed(log, SUMMARY_KEY, F.floor(version / SECONDS_PER_WEEK))
    measures = F.struct(*SUMMARY_MEASURES)

    deduplicated = get_latest_per_key(log, [*SUMMARY_KEY, VERSION_COLUMN])
    previous = max_before(F.struct(version, measures.alias("measures")))
    changes = (
        with_running_aggregates(
            deduplicated, SUMMARY_KEY, VERSION_COLUMN, load_week, previous=previous
        )
        .filter(~measures.eqNullSafe(F.col("previous.measures")))
        .drop("previous")
    )
    return with_running_aggregates(
        changes,
        SUMMARY_KEY,
        VERSION_COLUMN,
        load_week,
        revision=sum_before(F.lit(1)),
        superseded_at=min_after(version),
    ).withColumn("revision", (F.col("revision") + 1).cast("int"))
