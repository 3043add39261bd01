"""End-to-end CLI tests, from restoring CSV backups to loading the data mart."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tillbook.cli import EXIT_GATE_FAILED, main
from tillbook.plain_sql import get_statement
from tillbook.registry import get_all_queries
from tillbook.sources.parquet import read_table
from tillbook.streaming.outputs import FeedOutputs

BACKUP_CSV_ROWS = {
    "fct_transactions": "P1,C1,T1,I1,S1,2,box,5,10",
    "dim_item": 'I1,"Leaves, loose",a. Drink - Tea,5.5,Ruria,"",box',
    "dim_time": "T1,01-05-2023 09:00,9,1,W18,5,Q2,2023",
}
EXPECTED_MART_ROWS = [(date(2023, 5, 1), "Drink Tea", 10.0, 2, 1, 1_704_067_200)]


def run(warehouse, command):
    return main([*command.split(), "--warehouse", warehouse.root])


def test_each_pipeline_step_runs_as_a_separate_command(warehouse, tmp_path):
    for name, record in BACKUP_CSV_ROWS.items():
        (tmp_path / f"{name}.csv").write_text(f"header\n{record}\n")

    assert (
        run(
            warehouse,
            f"restore --backups {tmp_path} --tables {' '.join(BACKUP_CSV_ROWS)}",
        )
        == 0
    )
    for step in ("extract", "transform", "load"):
        assert run(warehouse, f"{step} --run-date 2024-01-01") == 0
    assert_same_rows(warehouse.mart().read(), EXPECTED_MART_ROWS)

    for recovery_command in (
        "rebuild",
        "repair --run-date 2024-01-01 --first 2023-05-01 --last 2023-05-31",
    ):
        warehouse.mart().table.replace(warehouse.mart().table.read().limit(0))
        assert run(warehouse, recovery_command) == 0
        assert_same_rows(warehouse.mart().read(), EXPECTED_MART_ROWS)


def test_failed_quality_gate_returns_dedicated_exit_code(warehouse, empty_dir, caplog):
    exit_code = run(warehouse, f"run --run-date 2024-01-01 --source-folder {empty_dir}")
    assert exit_code == EXIT_GATE_FAILED
    assert "dim_time_null_time_key = 0.0" in caplog.text


def test_stream_command_processes_input_directory(
    spark, warehouse, small_dir, tmp_path
):
    read_table(spark, small_dir, "transaction_feed").write.parquet(f"{tmp_path}/inbox")
    command = f"stream summary --inbox {tmp_path}/inbox --dimensions {small_dir}"
    assert run(warehouse, f"{command} --state-partitions 3") == 0
    assert len(list(Path(warehouse.checkpoint("summary")).glob("state/0/[0-9]*"))) == 3
    summary = FeedOutputs.of(warehouse).daily.summary.read().drop("status")
    assert_matches_sql(summary, get_statement("stream_daily_summary"), small_dir)


def test_query_command_writes_result(spark, small_dir, tmp_path):
    assert (
        main(
            ["query", "payment_mix", "--data", small_dir, "--output", f"{tmp_path}/mix"]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/mix"), get_statement("payment_mix"), small_dir
    )


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    query_names = [line.split(": ")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_all_queries())


def test_source_url_requires_jdbc_driver_class(warehouse, capsys):
    with pytest.raises(SystemExit):
        run(warehouse, "extract --run-date 2024-01-01 --source-url jdbc:derby:none")
    assert "--source-url needs" in capsys.readouterr().err
