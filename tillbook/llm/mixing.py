"""Interleave sources into a single training order using time-varying mixture weights.

A source's schedule gives its sampling rate at evenly spaced times from the start (0) to the end (1)
of training, with linear interpolation in between. Its integral is the source's overall weight,
which determines its target word count. Each source repeats its documents in the same seeded order
every epoch. Each copy is positioned at the time when the source's cumulative scheduled word count
reaches the copy's midpoint, and sorting by that time interleaves all sources.

Neither documents nor sources are collected or ranked in a single task, so this scales to any number
of sources and tolerates heavy skew between them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.arrays import bind
from tillbook.llm.frames import document_key, null_to_empty, store
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import rank_rows

# Maps a source's name and index (zero-based, in code point order, nulls last) to an array of two or
# more rates. Sources with a null or all-zero schedule are excluded; negative rates are clamped to 0.
Schedule = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times and at which positions each document appears in training.

    `budget` times the corpus word count is allocated to the sources by weight. Each target is
    capped at `max_epochs` times the source's size, and the excess is redistributed. Documents are
    never split, so a source misses its target by at most half a document.

    Returns one row per document with its `key`, `doc_id`, `source`, `size` in words, `source_size`,
    the source's `target`, the `positions` of its copies between 0 and 1, and the total words
    sampled (`taken`). A null source is treated as a source of its own. Documents with null text or
    no words are never sampled. Rows are deduplicated on id, source and text. Other columns are
    ignored, and the result is deterministic.
    """
    word_count = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = store(
        docs.select(
            document_key().alias("key"), "source", word_count.alias("size")
        ).distinct()
    )

    source_order = F.asc_nulls_last("source")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked_sources = rank_rows(source_sizes, [source_order], "source_size")
    rates = schedule(F.col("source"), F.col("position") - 1).cast("array<double>")
    sources = ranked_sources.rows.select(
        "source",
        "source_size",
        F.col("weight_before").alias("source_start"),
        F.transform(rates, lambda rate: F.greatest(rate, F.lit(0.0))).alias("rates"),
    )
    sources = store(sources.withColumn("demand", _integrate_schedule(F.col("rates"))))
    sources = sources.withColumn(
        "target", _target_word_count(sources, budget * ranked_sources.total, max_epochs)
    )

    sampling_order = [source_order, F.xxhash64(F.lit(seed), "key"), F.col("key")]
    ranked_docs = join_null_safe(
        rank_rows(doc_sizes, sampling_order, "size").rows, sources, ["source"]
    )
    return ranked_docs.select(
        "key",
        F.col("key.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        _training_positions().alias("positions"),
    ).withColumn("taken", F.col("size") * F.size("positions"))


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document once per planned position, globally sorted by position."""
    # A JSON string key is identical on both sides, so the window and the join share one shuffle.
    join_key = F.to_json(F.struct("key", "source")).alias("document")
    keyed_docs = docs.select(
        document_key().alias("key"), "source", F.struct("*").alias("row")
    )
    is_first_row = (
        F.row_number().over(Window.partitionBy("document").orderBy("document")) == 1
    )
    distinct_docs = (
        keyed_docs.select(join_key, "row")
        .withColumn("chosen", is_first_row)
        .filter("chosen")
    )
    positions = plan.select(join_key, F.explode("positions").alias("position"))
    return (
        distinct_docs.join(positions, "document")
        .orderBy("position", "document")
        .select("row.*")
    )


def _integrate_schedule(rates: Column) -> Column:
    """Return the schedule's cumulative integral at each knot; the last is the overall weight."""
    num_segments = F.size(rates) - 1
    mean_rates = F.zip_with(
        F.slice(rates, 1, num_segments),
        F.slice(rates, 2, num_segments),
        lambda a, b: (a + b) / 2,
    )
    return F.aggregate(
        mean_rates,
        F.array(F.lit(0.0)),
        lambda acc, rate: F.array_append(
            acc, F.element_at(acc, -1) + rate / num_segments
        ),
    )


def _target_word_count(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> Column:
    """Return each source's target, scaling weights so that the capped targets sum to `word_budget`.

    Uses water-filling: each iteration caps the sources that reach their limit at the current scale
    and redistributes the remaining budget.
    """
    weight = F.zeroifnull(F.element_at("demand", -1))
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (word_budget - capped_words) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return F.least(weight * scale, cap)
        scale = next_scale


def _training_positions() -> Column:
    """Compute the position of each copy of a document from its word offset within its source."""
    target = F.col("target")
    source_size = F.col("source_size")
    midpoint = F.col("weight_before") - F.col("source_start") + F.col("size") / 2
    num_copies = F.when(
        F.col("size") > 0, F.ceil((target - midpoint) / source_size)
    ).otherwise(0)
    return F.transform(
        F.array_repeat(midpoint, num_copies.cast("int")),
        lambda offset, epoch: _inverse_schedule_cdf(
            (offset + epoch * source_size) / target
        ),
    )


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Return the time at which the schedule's integral reaches `fraction` of its total."""
    rates = F.col("rates")
    cumulative_areas = F.col("demand")
    num_segments = F.size(rates) - 1
    target_area = fraction * F.element_at(cumulative_areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        # Solve rate * t + slope * t^2 / 2 = residual, in a form that is also valid for zero slope.
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        residual = (target_area - cumulative_areas[segment]) * num_segments
        sqrt_discriminant = F.sqrt(
            F.greatest(rate * rate + 2 * slope * residual, F.lit(0.0))
        )
        return (segment + 2 * residual / (rate + sqrt_discriminant)) / num_segments

    interior_areas = F.slice(cumulative_areas, 2, num_segments - 1)
    return bind(
        F.size(F.filter(interior_areas, lambda area: area < target_area)),
        solve_in_segment,
    )
