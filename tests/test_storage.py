"""Tests for snapshots, stored tables, sorted output and scratch space."""

from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillbook.scratch import materialize, materialize_steps, new_scratch_path
from tillbook.session import map_concurrently, create_small_dataframe
from tillbook.sources import files
from tillbook.sources.parquet import range_partition_and_sort
from tillbook.sources.snapshots import MissingSnapshotError
from tillbook.sources.versions import FINISHED_MARKER

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_failing_df(spark):
    failing_id = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("lost"))
    return spark.range(8).select(failing_id.alias("id"))


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_overwrite_replaces_only_given_tables_and_run_date(spark, warehouse):
    store = warehouse.staging
    store.write(MONDAY, {"a": spark.range(1)})
    store.write(TUESDAY, {"a": spark.range(2), "b": spark.range(3)})
    store.write(TUESDAY, {"a": spark.range(0)})

    snapshots = [(MONDAY, "a"), (TUESDAY, "a"), (TUESDAY, "b")]
    assert [store.read(*snapshot).count() for snapshot in snapshots] == [1, 0, 3]


def test_multi_table_write_is_discarded_if_one_table_fails(spark, warehouse):
    store = warehouse.staging
    store.write(MONDAY, {"a": spark.range(1)})
    with pytest.raises(PySparkException, match="lost"):
        store.write(MONDAY, {"a": spark.range(2), "b": make_failing_df(spark)})
    assert store.read(MONDAY, "a").count() == 1
    assert not store.holds(MONDAY, ["a", "b"])


def test_uncommitted_snapshot_is_not_readable(spark, warehouse):
    store = warehouse.staging
    store.write(MONDAY, {"a": spark.range(1)})
    Path(store.find(MONDAY, "a")).with_name(FINISHED_MARKER).unlink()

    with pytest.raises(MissingSnapshotError):
        store.read(MONDAY, "a")
    store.write(MONDAY, {"a": spark.range(2)})
    assert store.read(MONDAY, "a").count() == 2


def test_versioned_table_supports_self_overwrite_with_snapshot_isolation(
    spark, warehouse
):
    table = warehouse.versioned_table("space", "numbers", spark.range(0).schema, ["id"])
    assert table.read().count() == 0
    table.replace(spark.range(2))
    old_version_df = table.read()

    table.replace(table.read().withColumn("id", F.col("id") + 10))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(make_failing_df(spark))

    assert_same_rows(table.read(), [(10,), (11,)])
    assert_same_rows(old_version_df, [(0,), (1,)])


def test_create_if_absent_preserves_existing_rows(spark, warehouse):
    table = warehouse.append_table("space", "numbers", spark.range(0).schema)
    for expected_count in range(2):
        table.create_if_absent()
        assert table.read().count() == expected_count
        table.append(create_small_dataframe(spark, [(1,)], "id int"))
    assert_same_rows(table.read(), [(1,), (1,)])


def test_range_partitioning_writes_sorted_files_and_splits_hot_key(spark, tmp_path):
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 50).when(row_id % 11 != 0, row_id * 7 % 100)
    skewed_df = spark.range(0, 8000, numPartitions=16).select(key.alias("key"))
    range_partition_and_sort(skewed_df, ["key"], files=8).write.parquet(
        str(tmp_path / "sorted")
    )

    paths = sorted(tmp_path.glob("sorted/*.parquet"))
    keys_per_file = [
        pq.read_table(path)["key"].fill_null(-1).to_pylist() for path in paths
    ]
    assert sum(map(len, keys_per_file)) == 8000 and max(map(len, keys_per_file)) < 2000
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(keys_per_file))


def test_scratch_path_uses_shared_checkpoint_dir():
    path = new_scratch_path(make_stub_session("yarn", "hdfs:///shared/"), "table")
    assert path.startswith("hdfs:///shared/tillbook/table-")


def test_checkpoint_dir_is_required_outside_local_mode():
    assert new_scratch_path(make_stub_session("local[2]", None), "table")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", None), "table")


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert map_concurrently(spark, context.getLocalProperty, ["owner"]) == [
            "nightly"
        ]
    finally:
        context.setLocalProperty("owner", None)


def test_materialize_steps_deletes_only_its_intermediate_files(spark):
    input_df = materialize(spark.range(3))
    intermediate_paths = []

    def run_steps():
        doubled_df = materialize(input_df.selectExpr("2 * id AS id"))
        intermediate_paths.extend(doubled_df.inputFiles())
        return doubled_df.filter("id > 0")

    assert_same_rows(materialize_steps(spark, run_steps), [(2,), (4,)])
    assert intermediate_paths and not any(
        files.exists(spark, path) for path in intermediate_paths
    )
    assert input_df.count() == 3
