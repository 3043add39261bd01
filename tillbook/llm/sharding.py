"""Partition ordered rows into contiguous shards, minimizing the size of the largest shard.

The minimum feasible capacity is found by binary search with a greedy feasibility check. The search
is sequential, so it runs on a histogram aggregated by Spark: a few thousand spans of consecutive
groups, each with its total size. A multi-group span is initially assumed to be splittable at any
point. Spans that contain a split point are refined into smaller spans, and the search is repeated.
Once all split points fall on span boundaries they are feasible, and also optimal, because they
solve a relaxation of the problem. The histogram grows with the shard count, and only
logarithmically with the row count.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.arrays import count_not_above, long_array
from tillbook.llm.frames import null_to_empty, store
from tillbook.operators.ranking import rank_rows

# Each refinement splits a span into at most 2^10 smaller spans.
HISTOGRAM_BITS = 10


class _Span(NamedTuple):
    """An inclusive range of groups from `first` to `last`, with its total size and row count."""

    first: int
    last: int
    size: int
    rows: int


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Build a manifest that balances shards by byte size and co-locates identical texts.

    Returns `doc_id`, `size` (UTF-8 bytes plus one for a separator), `text_crc32`, `shard` and
    `slot`. Groups are ordered by text hash, which also randomizes the corpus order. Null text is
    treated as empty, each duplicate row gets its own slot, and other columns are ignored.
    """
    entries = docs.select(
        "doc_id",
        _text_size().alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        _text_group().alias("text_hash"),
    )
    return assign_shards(entries, F.col("text_hash"), F.col("size"), num_shards).drop(
        "text_hash"
    )


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write the shards of `shard_documents` to a new directory as Parquet, under `shard=<n>`.

    Read in filename order, a shard's files contain its rows in slot order, with all input columns
    except any named `shard`. Multiple tasks can write to a shard, and empty shards have no
    directory. Each row's shard is derived from its own text, so no join is needed.
    """
    entries = store(
        docs.select(_text_group().alias("group"), _text_size().alias("size"))
    )
    lower_bounds = [
        span.first for span in _shard_spans(entries, num_shards, HISTOGRAM_BITS)
    ]
    sort_keys = [F.col("shard"), _text_group(), F.col("doc_id")]
    sharded_df = docs.withColumn(
        "shard", count_not_above(lower_bounds[1:], _text_group())
    )
    sorted_df = sharded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    num_shards: int,
    outline_bits: int = HISTOGRAM_BITS,
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (position within the shard) columns.

    `group` is an integer sort key; rows with the same key go to the same shard. A null group is
    treated as 0, and a size that is null or below 1 as 1. Shards are left empty only if the groups
    are too few or too large to fill them. The input is materialized, so pass a manifest rather
    than the full payload.
    """
    entries = store(
        df.select(
            F.struct("*").alias("row"),
            F.zeroifnull(group.cast("long")).alias("group"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        )
    )

    # Zero-based offset of each shard's first row in the global sort order.
    row_offsets = [
        0,
        *accumulate(
            span.rows for span in _shard_spans(entries, num_shards, outline_bits)
        ),
    ]
    ranked_df = rank_rows(entries, [F.col("group"), F.col("row")], "size").rows
    shard = count_not_above(row_offsets[1:], F.col("position") - 1)
    slot = F.col("position") - 1 - long_array(row_offsets)[shard]
    assigned_row = F.col("row").withField("shard", shard).withField("slot", slot)
    return ranked_df.select(assigned_row.alias("row")).select("row.*")


def _text_group() -> Column:
    return F.xxhash64(null_to_empty("text"))


def _text_size() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long") + 1


def _shard_spans(entries: DataFrame, num_shards: int, bits: int) -> list[_Span]:
    """Compute shard spans from materialized `group` and `size`. Only trailing shards may be empty."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spans: list[_Span] = []
    coarse_spans = [_Span(-(2**63), 2**63 - 1, 0, 0)]
    while coarse_spans:
        spans = sorted(
            {*spans} - {*coarse_spans} | _refine_spans(entries, coarse_spans, bits)
        )
        histogram = _SpanHistogram(spans)
        split_points = histogram.cuts(num_shards)
        coarse_spans = histogram.spans_cut_by(split_points)

    bounds = sorted(
        {
            0,
            len(spans),
            *(bisect_left(histogram.edges, point) for point in split_points),
        }
    )
    return [_merge_spans(spans[start:end]) for start, end in pairwise(bounds)]


def _merge_spans(spans: Sequence[_Span]) -> _Span:
    size = sum(span.size for span in spans)
    row_count = sum(span.rows for span in spans)
    return _Span(spans[0].first, spans[-1].last, size, row_count)


def _refine_spans(
    entries: DataFrame, coarse_spans: Sequence[_Span], bits: int
) -> set[_Span]:
    """Split each span by the leading bits in which its groups differ. Spans must be sorted."""
    group = F.col("group")
    shifts = [
        max(0, (span.last - span.first).bit_length() - bits) for span in coarse_spans
    ]
    in_range_df = entries.withColumn(
        "span", count_not_above([span.first for span in coarse_spans], group) - 1
    ).filter(group <= F.get(long_array([span.last for span in coarse_spans]), "span"))
    prefix = F.call_function(
        "shiftright", group, long_array(shifts)[F.col("span")].cast("int")
    )
    totals_df = in_range_df.groupBy("span", prefix).agg(
        F.min(group), F.max(group), F.sum("size"), F.count("*")
    )
    return {_Span(*row[2:]) for row in totals_df.collect()}


class _SpanHistogram:
    """A histogram of consecutive spans. A split point is the cumulative size that precedes it."""

    def __init__(self, spans: Sequence[_Span]) -> None:
        self.spans = spans
        self.edges = list(accumulate((span.size for span in spans), initial=0))
        self.total = self.edges[-1]

    def cuts(self, num_shards: int) -> list[int]:
        """Return the split points between shards, as evenly spaced as the minimum capacity allows."""
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self._fits(size, num_shards)
        )
        min_starts = [self.total]
        for _ in range(num_shards - 1):
            min_starts.append(self._shard_start(min_starts[-1], capacity))

        split_points, start = [], 0
        for remaining in range(num_shards, 1, -1):
            target = start + max(1, (self.total - start) // remaining)
            lower, upper = self._around(target)
            nearest = (
                lower if lower > start and target - lower <= upper - target else upper
            )
            start = min(
                max(nearest, min_starts[remaining - 1]),
                self._shard_end(start, capacity),
            )
            split_points.append(start)
        return split_points

    def spans_cut_by(self, split_points: Sequence[int]) -> list[_Span]:
        """Return the spans that strictly contain a split point, in ascending order."""
        interior_points = set(split_points).difference(self.edges)
        return sorted(
            {
                self.spans[bisect_right(self.edges, point) - 1]
                for point in interior_points
            }
        )

    def _fits(self, capacity: int, num_shards: int) -> bool:
        end = 0
        for _ in range(num_shards):
            end = self._shard_end(end, capacity)
        return end == self.total

    # A group that exceeds the capacity gets its own shard. It determines the maximum shard size
    # regardless, and isolating it keeps the remaining shards balanced.
    def _shard_end(self, start: int, capacity: int) -> int:
        return max(self._around(start + capacity)[0], self._around(start + 1)[1])

    def _shard_start(self, end: int, capacity: int) -> int:
        return min(self._around(end - capacity)[1], self._around(end - 1)[0])

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest candidate split points at or before, and at or after, `offset`."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.edges, offset) - 1
        if (
            self.edges[index] == offset
            or self.spans[index].first < self.spans[index].last
        ):
            return offset, offset
        return self.edges[index], self.edges[index + 1]
