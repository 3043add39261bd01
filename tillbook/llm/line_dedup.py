"""Remove lines that duplicate an earlier line in the corpus, within a maximum edit distance.

Near-duplicates are found with a deletion-neighbourhood join. A variant of a line has `max_edits`
gaps, each either replacing a character or inserted without deleting one. Two lines are within that
edit distance if and only if they share a variant, including its gaps. All lines with the same
variant therefore match each other, so each is joined only to the earliest, avoiding an all-pairs
join.

Variants far outnumber characters, so lossless pruning runs first, cheapest step first. Exact
duplicates are collapsed to their first occurrence. Two blocking filters then exclude lines that
cannot have a near-duplicate:

1. Substring: if a line is split into `max_edits + 1` segments, any near-duplicate contains at least
   one of them unchanged.
2. Subsequence: if characters are assigned to buckets, an edit affects at most two buckets, so
   near-duplicates are identical once the affected buckets are removed from both.

Variants are generated only for lines that pass both filters.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillbook.functions.arrays import bind
from tillbook.llm.batches import sizes_to_offsets, split_batches
from tillbook.llm.frames import document_key, store, store_with_cleanup
from tillbook.operators.joins import join_null_safe, apply_join_hint
from tillbook.session import shuffle_partitions

MAX_EDITS = 1

_SLICE_BYTES = 2_000_000
_SUBSEQUENCE_SLICE_BYTES = 250_000
_VARIANT_SLICE_BYTES = 50_000
# Variants use a polynomial hash over code points. The gap sentinel is outside the Unicode range.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_GAP_SENTINEL = np.uint64(0x110001)


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove duplicate lines from the documents and add a `removed_lines` count.

    Text is split on line feeds. A line is removed if an earlier line is within `max_edits` code
    point insertions, deletions or substitutions, even if that earlier line is also removed. Lines
    are ordered by `doc_id` (nulls first), then by position. Whitespace-only lines are always kept.
    Null text stays null, and text with all its lines removed becomes empty. Rows with the same id
    and text are treated as one document and get the same result. All other columns pass through,
    except an existing `removed_lines`, which is overwritten.

    The cost of each candidate line is O(length ** max_edits).
    """
    row_with_count = F.col("row").withField(
        "removed_lines", F.zeroifnull(F.array_size("numbers"))
    )
    return _rewrite_documents(docs, max_edits).select(F.inline(F.array(row_with_count)))


def drop_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Like `dedup_lines`, but keep the input columns and drop documents that become blank."""
    is_unchanged_or_nonblank = F.isnull("numbers") | F.col("row.text").rlike(r"(?U)\S")
    return (
        _rewrite_documents(docs, max_edits)
        .filter(is_unchanged_or_nonblank)
        .select("row.*")
    )


def find_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return the `place` (`document` key and line `number`) of each line `dedup_lines` removes."""
    texts = docs.select(document_key().alias("document"), "text")
    location = F.struct("document", "number").alias("place")
    hashed = texts.mapInArrow(
        partial(_hash_lines, max_edits),
        "document struct<id: long, version: long>, number int, digest binary, keys array<long>",
    )
    lines = store(hashed.select(location, "digest", "keys"))
    agg_exprs = F.min("place").alias("first"), F.count("*").alias("n")
    distinct_lines = store(
        lines.groupBy("digest").agg(*agg_exprs, F.first("keys").alias("keys"))
    )
    duplicate_digests = store(
        distinct_lines.filter(F.col("n") > 1).select("digest", "first")
    )
    exact_duplicates = (
        lines.join(duplicate_digests, "digest")
        .filter(F.col("place") != F.col("first"))
        .select("place")
    )
    if not max_edits:
        return exact_duplicates
    candidates = _fetch_lines(
        texts, _filter_by_shared_key(distinct_lines.withColumnRenamed("first", "place"))
    )
    return exact_duplicates.union(
        _find_near_duplicate_lines(
            _filter_by_shared_subsequence(candidates, max_edits), max_edits
        )
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check for an edit distance <= `max_edits`. Linear in length, unlike Spark's `levenshtein`."""
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    suffix_starts = (
        (prefix_len + 1, prefix_len + 1),
        (prefix_len + 1, prefix_len),
        (prefix_len, prefix_len + 1),
    )
    return any(
        is_within_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in suffix_starts
    )


def _rewrite_documents(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each `row` with deduplicated text and the removed line `numbers` (null if none)."""
    spark = docs.sparkSession
    removed_lines = store_with_cleanup(
        spark, lambda: _line_numbers_by_document(find_duplicate_lines(docs, max_edits))
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    text = F.col("row.text")
    removed_indices = F.col("numbers")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    cleaned_text = F.when(removed_indices.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
    # Wrap the row in a generator so that downstream filters do not recompute the text.
    row = F.explode(F.array(F.col("row").withField("text", cleaned_text)))
    joined = join_null_safe(keyed_docs, apply_join_hint(removed_lines), ["document"])
    return joined.select(row.alias("row"), "numbers")


def _filter_by_shared_key(lines: DataFrame) -> DataFrame:
    """Return each line's `place` once per blocking key that it shares with another line."""
    keys = lines.select("place", F.explode("keys").alias("key"))
    shared_keys = store(
        keys.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return join_null_safe(keys, shared_keys, ["key"], "semi").select("place")


def _filter_by_shared_subsequence(lines: DataFrame, max_edits: int) -> DataFrame:
    """Keep lines that share a subsequence hash with another line. The input must be distinct."""
    schema = lines.select("place").schema.add("keys", ArrayType(LongType()))
    subsequence_keys = store(
        lines.mapInArrow(partial(_emit_subsequence_hashes, max_edits), schema)
    )
    return store(lines.join(_filter_by_shared_key(subsequence_keys), "place", "semi"))


def _fetch_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the `text` of the line at each `place`."""

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda n: F.struct(n.alias("number"), lines[n].alias("text"))
        )

    line_numbers = store(_line_numbers_by_document(locations))
    matched_docs = join_null_safe(
        texts, apply_join_hint(line_numbers), ["document"], "inner"
    )
    lines = matched_docs.select(
        "document", F.inline(bind(F.split("text", "\n"), select_lines))
    )
    return store(
        lines.select(F.struct("document", "number").alias("place"), "text").distinct()
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier line in `lines`."""
    variants = lines.repartition(
        shuffle_partitions(lines.sparkSession), "place"
    ).mapInArrow(
        partial(_emit_variant_hashes, max_edits),
        lines.select("place").schema.add("variant", "long"),
    )
    # Few variants are shared, so filter by count first, which is cheaper than min(place).
    shared_variants = variants.groupBy("variant").count().filter(F.col("count") > 1)
    matches = store(join_null_safe(variants, shared_variants, ["variant"], "semi"))
    earliest = matches.groupBy("variant").agg(F.min("place").alias("earlier"))
    candidate_pairs = (
        join_null_safe(matches, earliest, ["variant"], "inner")
        .filter(F.col("place") != F.col("earlier"))
        .select("place", "earlier")
        .distinct()
    )
    text_pairs = candidate_pairs.join(lines, "place").join(
        lines.toDF("earlier", "earlier_text"), "earlier"
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array(
            [is_within_edit_distance(a, b, max_edits) for a, b in pairs], pa.bool_()
        )

    return store(
        text_pairs.filter(is_near_duplicate("text", "earlier_text"))
        .select("place")
        .distinct()
    )


def _line_numbers_by_document(locations: DataFrame) -> DataFrame:
    return locations.groupBy("place.document").agg(
        F.collect_set("place.number").alias("numbers")
    )


def _hash_lines(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line, with its digest and its segment hashes as `keys`."""
    get_slices = lru_cache(maxsize=10_000)(partial(_blocking_slices, max_edits))
    for batch in split_batches(batches, _SLICE_BYTES):
        row_indices = []
        line_numbers = []
        digests = []
        keys = []
        offsets = [0]
        for row, text in enumerate(batch["text"].fill_null("").to_pylist()):
            for line_number, line in enumerate(text.split("\n")):
                if line and not line.isspace():
                    row_indices.append(row)
                    line_numbers.append(line_number)
                    digests.append(xxh3_128_digest(line.encode()))
                    slices = get_slices(len(line))
                    keys += {
                        xxh3_64_intdigest(line[span].encode(), seed)
                        for seed, span in slices
                    }
                    offsets.append(len(keys))
        hashes = np.array(keys, np.uint64).view(np.int64)
        yield pa.record_batch(
            {
                "document": batch["document"].take(pa.array(row_indices, pa.int32())),
                "number": pa.array(line_numbers, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hashes),
            }
        )


def _blocking_slices(max_edits: int, length: int) -> list[tuple[int, slice]]:
    """Return (segment index, slice) pairs. Near-duplicates share text for at least one index.

    The shorter line determines the segment width. The first and last segments are anchored to the
    ends of the line, while interior segments may be shifted by edits.
    """
    if not max_edits:
        return []
    lengths = range(max(length - max_edits, 0), length + 1)
    slices = []
    for width in {shorter_length // (max_edits + 1) for shorter_length in lengths}:
        slices += [(0, slice(width)), (max_edits, slice(length - width, length))]
        for segment in range(1, max_edits):
            starts = range(
                max(segment * width - max_edits, 0), segment * width + max_edits + 1
            )
            slices += [(segment, slice(start, start + width)) for start in starts]
    return slices


def _emit_subsequence_hashes(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SUBSEQUENCE_SLICE_BYTES):
        hashes = _subsequence_hashes(batch["text"].to_pylist(), 2 * max_edits + 2)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(hashes)
        keys = pa.ListArray.from_arrays(offsets, hashes.T.ravel())
        yield pa.record_batch({"place": batch["place"], "keys": keys})


def _subsequence_hashes(lines: list[str], num_buckets: int) -> np.ndarray:
    """Hash each line once per pair of buckets, using only the characters in those buckets."""
    # Bucket characters by the low byte of their code point.
    low_bytes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(
        np.uint8
    )
    byte_to_bucket = bytes(byte % num_buckets for byte in range(256))
    char_buckets = np.frombuffer(
        low_bytes.tobytes().translate(byte_to_bucket), np.uint8
    )
    line_offsets = sizes_to_offsets(np.fromiter(map(len, lines), np.int64))
    hashes = []
    for seed, (first, second) in enumerate(combinations(range(num_buckets), 2)):
        indices = np.flatnonzero((char_buckets == first) | (char_buckets == second))
        subsequences, offsets = (
            low_bytes[indices].tobytes(),
            indices.searchsorted(line_offsets).tolist(),
        )
        hashes.append(
            [
                xxh3_64_intdigest(subsequences[start:end], seed)
                for start, end in pairwise(offsets)
            ]
        )
    return np.array(hashes, np.uint64).view(np.int64)


def _emit_variant_hashes(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, int(_VARIANT_SLICE_BYTES ** (1 / max_edits))):
        hashes = [
            _variant_hashes(
                np.frombuffer(line.encode("utf-32-le"), np.uint32) + 1, max_edits
            )
            for line in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(variants) for variants in hashes]
        )
        variants = np.concatenate(hashes).view(np.int64)
        yield pa.record_batch(
            {"place": batch["place"].take(row_indices), "variant": variants}
        )


def _variant_hashes(codes: np.ndarray, num_gaps: int) -> np.ndarray:
    """Hash every variant of a line with `num_gaps` gaps, in constant time per variant."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(codes) + 1, _HASH_BASE)))
    prefixes = np.cumsum(np.append(np.uint64(0), codes * powers[:-2]))
    prefixes_with_gap = prefixes + _GAP_SENTINEL * powers[:-1]
    if num_gaps == 1:
        suffixes = prefixes[-1] - prefixes
        return np.concatenate(
            [
                prefixes_with_gap[:-1] + suffixes[1:],
                prefixes_with_gap + suffixes * _HASH_BASE,
            ]
        )
    return np.concatenate(
        [
            prefixes_with_gap[pos]
            + powers[pos + 1] * _variant_hashes(codes[suffix_start:], num_gaps - 1)
            for pos in range(len(codes) + 1)
            for suffix_start in {pos, min(pos + 1, len(codes))}
        ]
    )
