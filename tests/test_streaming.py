"""Tests for streaming jobs: state across batches, late data and batch replay."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tests.builders import star, table
from tests.comparison import assert_same_rows
from tillbook.schemas import MART_SCHEMA
from tillbook.session import create_small_dataframe
from tillbook.streaming import jobs, runner
from tillbook.streaming.outputs import FeedOutputs

MAY_1 = date(2023, 5, 1)
NOON = datetime(2024, 1, 1, 12)


class StreamingJobHarness:
    """Runs a streaming job on an input directory, restarting it for each batch."""

    def __init__(self, folder, job):
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.job = job

    def deliver(self, batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(str(self.inbox))
        stream = runner.read_file_stream(
            batch_df.sparkSession, str(self.inbox), batch_df.schema
        )
        runner.start(
            self.job, stream, str(self.checkpoint), state_partitions=2
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the last commit to simulate a crash between writing and committing a batch."""
        batch_id = max(
            int(path.name) for path in self.checkpoint.glob("commits/[0-9]*")
        )
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def outputs(warehouse):
    return FeedOutputs.of(warehouse)


def feed(spark, columns, rows):
    return table(
        spark,
        "transaction_feed",
        f"arrived_at {columns}",
        [(NOON, *row) for row in rows],
    )


def test_land_feed_deduplicates_across_batches_and_replays(spark, outputs, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, partial(jobs.land_feed, lines=outputs.lines)
    )
    harness.deliver(feed(spark, "feed_id", [(1,), (1,), (2,)]))
    harness.forget_last_commit()
    harness.deliver(feed(spark, "feed_id", [(2,), (3,)]))

    landed_df = outputs.lines.read().select("feed_id", "arrival_date")
    assert_same_rows(landed_df, [(feed_id, NOON.date()) for feed_id in (1, 2, 3)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_replay_delivers_each_row_once_across_batches(spark, tmp_path):
    batches = {}

    def job(stream):
        return stream.writeStream.foreachBatch(
            lambda df, batch_id: batches.update({batch_id: df.collect()})
        )

    input_df = spark.range(0, 30, 1, 2)
    runner.replay(job, input_df, input_df.schema, str(tmp_path))
    assert list(batches) == [0, 1, 2]
    assert_same_rows(input_df, sum(batches.values(), []))


def test_summary_counts_each_line_and_customer_once_across_batches(
    spark, outputs, tmp_path
):
    _, items, times = star(spark, []).values()
    job = partial(
        jobs.maintain_summary, items=items, times=times, summary=outputs.daily
    )
    harness = StreamingJobHarness(tmp_path, job)
    columns = "feed_id customer_key item_key time_key total_price"

    harness.deliver(feed(spark, columns, [(1, "ann", "I1", "T1", 10)]))
    assert_same_rows(
        outputs.daily.summary.read(), [(MAY_1, "Tea", 10, 1, 1, "inserted")]
    )

    harness.forget_last_commit()
    batch = [
        (1, "ann", "I1", "T1", 10),
        (2, "ann", "I1", "T1", 5),
        (3, None, None, None, None),
    ]
    harness.deliver(feed(spark, columns, batch))
    expected = [
        (MAY_1, "Tea", 15, 2, 1, "restated"),
        (None, None, None, 1, 0, "inserted"),
    ]
    assert_same_rows(outputs.daily.summary.read(), expected)


def test_mart_upsert_ignores_late_arriving_older_version(spark, warehouse, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, partial(jobs.maintain_mart, mart=warehouse.mart())
    )
    first = [
        (MAY_1, "new", 1.0, 1, 1, 9),
        (None, "tie", 2.0, 1, 1, 5),
        (None, None, 1.0, 1, 1, 1),
    ]
    second = [(MAY_1, "new", 7.0, 1, 1, 8), (None, "tie", 1.0, 1, 1, 5)]
    second.append((None, None, None, 1, 1, 2))

    harness.deliver(create_small_dataframe(spark, first, MART_SCHEMA))
    assert_same_rows(warehouse.mart().read(), first)
    harness.forget_last_commit()
    harness.deliver(create_small_dataframe(spark, second, MART_SCHEMA))
    assert_same_rows(warehouse.mart().read(), [*first[:2], second[2]])
    warehouse.mart().rebuild()
    assert_same_rows(warehouse.mart().read(), [*first[:2], second[2]])


def test_failing_day_passes_after_enough_valid_rows_arrive(spark, outputs, tmp_path):
    harness = StreamingJobHarness(
        tmp_path, partial(jobs.maintain_day_scores, scores=outputs.day_scores)
    )

    harness.deliver(feed(spark, "feed_id customer_key", [(0, None), (1, "ann")]))
    results_df = outputs.day_scores.read().select("row_count", "passed", "day_passed")
    assert_same_rows(results_df, [(2, True, False)] * 8 + [(2, False, False)])

    valid_rows = [(feed_id, "") for feed_id in range(2, 10)]
    harness.deliver(feed(spark, "feed_id customer_key", [(0, None), *valid_rows]))
    results_df = outputs.day_scores.read().select("row_count", "passed", "day_passed")
    assert_same_rows(results_df, [(10, True, True)] * 9)


def test_late_row_splits_inactivity_gap(spark, outputs, tmp_path):
    def after_noon(hours):
        return NOON + timedelta(hours=hours)

    def make_arrivals(*rows):
        return table(spark, "transaction_feed", "store_key arrived_at", list(rows))

    harness = StreamingJobHarness(
        tmp_path, partial(jobs.maintain_silences, silences=outputs.silences)
    )
    harness.deliver(make_arrivals(("S1", after_noon(0)), ("S1", after_noon(60))))
    assert_same_rows(
        outputs.silences.read(), [("S1", after_noon(0), after_noon(60), 60 * 3600)]
    )

    harness.deliver(make_arrivals(("S1", after_noon(24)), (None, after_noon(85))))
    expected = [
        ("S1", after_noon(24), after_noon(60), 36 * 3600),
        ("S1", after_noon(60), None, 25 * 3600),
    ]
    assert_same_rows(outputs.silences.read(), expected)
