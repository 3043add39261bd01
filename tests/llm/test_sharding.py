"""Tests for minimax sharding against a dynamic programming reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.builders import documents, uses_python_udf
from tillbook.llm import queries
from tillbook.llm.sharding import assign_shards, shard_documents, write_shards
from tillbook.session import create_small_dataframe


def min_shard_capacity(sizes, shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split])
                for split in range(count + 1)
            )
            for count, total in enumerate(prefix_sums)
        ]
    return best[-1]


def shard_sizes(rows):
    """Return each shard's total size, asserting that its slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def collect_shard_assignments(spark, rows, shards):
    df = create_small_dataframe(spark, rows, "group long, size long").withColumn(
        "shard", F.lit("old")
    )
    return assign_shards(
        df, F.col("group"), F.col("size"), shards, outline_bits=2
    ).collect()


@pytest.mark.parametrize(("shards", "keys"), [(1, 50), (3, 2**63), (8, 50), (8, 2**63)])
def test_minimizes_largest_shard_over_contiguous_splits(spark, shards, keys):
    rng = random.Random(shards)
    groups = [rng.randrange(-keys, keys) for _ in range(120)]
    rows = [(rng.choice(groups), int(rng.paretovariate(1.5) * 10)) for _ in range(300)]
    result = collect_shard_assignments(spark, rows, shards)

    totals = [
        sum(size for key, size in rows if key == group) for group in sorted(set(groups))
    ]
    assert max(shard_sizes(result).values()) == min_shard_capacity(totals, shards)
    assert set(shard_sizes(result)) == set(range(shards))
    assert sorted(row[:2] for row in result) == sorted(rows)
    sorted_rows = sorted(result, key=lambda row: (row.shard, row.slot))
    assert [row.group for row in sorted_rows] == sorted(key for key, _ in rows)
    assert len({(row.group, row.shard) for row in result}) == len(
        {row.group for row in result}
    )


def test_skewed_group_leaves_remaining_shards_balanced(spark):
    rows = [(group, 1) for group in range(700)] + [(999, 1)] * 350
    assert shard_sizes(collect_shard_assignments(spark, rows, 8)) == dict(
        enumerate([100] * 7 + [350])
    )


def test_equal_sized_groups_leave_no_shard_empty(spark):
    sizes = shard_sizes(
        collect_shard_assignments(spark, [(group, 5) for group in range(9)], 8)
    )
    assert sorted(sizes.values()) == [5] * 7 + [10]


def test_sizes_edge_case_rows_and_colocates_duplicate_texts(spark):
    rows = [(None, None), (1, ""), (2, "é😀"), (2, "é😀"), (3, "x" * 1_000_000)]
    manifest = shard_documents(documents(spark, rows), 8)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        manifest.drop("shard", "slot"),
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded],
    )
    assert sorted(shard_sizes(manifest.collect()).values()) == [2, 14, 1_000_001]
    assert not uses_python_udf(manifest)
    assert shard_documents(documents(spark, []), 8).collect() == []


@pytest.mark.parametrize("count", [0, 90])
def test_writes_rows_in_manifest_order(spark, tmp_path, count):
    rows = [(n or None, ["copy", None, "x" * n][n % 3]) for n in range(count)]
    docs = documents(spark, rows + rows[:5])
    write_shards(docs, 4, f"{tmp_path}/shards")

    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    tables = [(file.parent.name, pq.ParquetFile(file).read()) for file in files]
    assert all(table.column_names == docs.columns for _, table in tables)
    manifest = shard_documents(docs, 4).orderBy("shard", "slot").collect()
    written = [
        (name, doc_id)
        for name, table in tables
        for doc_id in table["doc_id"].to_pylist()
    ]
    assert written == [(f"shard={row.shard}", row.doc_id) for row in manifest]


def test_corpus_shards_are_balanced(spark, medium_dir):
    sizes = shard_sizes(queries.document_shards(spark, medium_dir).collect())
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
