"""End-to-end tests for CLI arguments, output and exit codes."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import list_data_files
from tillhouse.cli import main
from tillhouse.registry import discover_queries


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_imports_extracts_into_orc_lake_and_exports_csv_report(
    run, tiny_extracts, tmp_path
):
    lake_args = (tmp_path / "lake", "--gold", tmp_path / "reports", "--format", "orc")
    run("import", *lake_args, tiny_extracts)
    assert "|2023|3|2|24.0|0.0|" in run("daily", *lake_args, "--run-date", "2023-03-17")
    run("report", *lake_args, "--first-day", "2023-03-15", "--csv")
    csv_text = Path(tmp_path, "reports", "sales_report_tumbler.csv").read_text()
    assert csv_text.splitlines()[1:] == ["2023,3,1,12.0,null"]


def test_layers_can_be_run_individually(spark, run, tiny_lake):
    root = Path(tiny_lake.bronze_root).parent
    assert "|duplicate_keys|1|false|" in run("check", root, "transaction_log")
    run("silver", root)
    run("silver", root, "--mode", "append")
    assert "|product0|2023|3|4|40.0|67.0|" in run("report-all", root)
    run("dimensions", root)
    assert spark.read.parquet(f"{tiny_lake.silver_root}/user_history").count() == 2
    assert "|South|" in run("stream", root, "current-users")
    assert main(["stream", str(root), "transactions-to-silver"]) == 1


def test_clickstream_quality_gate_traffic_and_robot_scoring_commands(
    spark, run, tiny_lake
):
    root = Path(tiny_lake.bronze_root).parent
    assert "|2023-03-14|1|1|2|passed|1|" in run(
        "gate", root, "--allowed-shortfall", 0.5
    )
    run("traffic", root)
    assert spark.read.parquet(f"{tiny_lake.silver_root}/hits").count() == 4
    assert "|is_automated|" in run("model", root, "robots")


def test_repair_restate_and_query_before_and_after_incremental_load(
    run, tiny_lake, tiny_extracts
):
    root = Path(tiny_lake.bronze_root).parent
    assert "|2023-02-01|2|0|" in run("repair", root)
    assert "|product0|2023|3|NULL|1|" in run("restate", root)
    source_args = (
        "--source",
        "transaction_log",
        f"{tiny_extracts}/transaction_log_stage.parquet",
    )
    run("daily", root, *source_args, "--lookback-days", 1, "--run-date", "2023-03-17")
    assert "|product0|2023|3|1|3|" in run("restate", root)
    assert "|2023-03-16|" in run("query", "latest_transaction_date", root)
    assert "|product0|2023-03-01|3|1.0|" in run(
        "model", root, "forecast", "--cutoff", "2023-03-01"
    )


def test_schema_evolution_maintenance_and_fact_commands(run, tiny_lake, tiny_extracts):
    root = Path(tiny_lake.bronze_root).parent
    run("declare", root, "clickstream", "browser string")
    assert "browser" in tiny_lake.bronze("clickstream").read().columns
    source_path = f"{tiny_extracts}/products.parquet"
    assert "|price|added|NULL|double|" in run(
        "evolve", root, "prices", source_path, "--number", 1
    )
    assert "|2023-03-14|1|1|" in run("compact", root, "clickstream")
    assert "|bronze_users|2023-03-17|0|0|" in run(
        "erase", root, "--run-date", "2023-03-17"
    )
    assert "|W2|purchase|2023-03-14|NULL|product0|NULL|1|10.0|10.0|" in run(
        "facts", root
    )


def test_quarantine_loads_rules_from_file(run, tiny_lake, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"in_march": "month(utc_date) = 3"}')
    stdout = run(
        "quarantine", Path(tiny_lake.bronze_root).parent, "--rules", rules_path
    )
    assert "|2023-03-14|in_march|" in stdout and "W1" not in stdout


def test_lists_every_registered_query_with_description(run):
    lines = run("list").splitlines()
    assert len(lines) == len(discover_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_backfill_end_date_defaults_to_yesterday(run, tiny_extracts, tmp_path):
    source_path = f"{tiny_extracts}/transaction_log.parquet"
    stdout = run(
        "backfill", tmp_path, "transaction_log", source_path, "--start", "2023-02-01"
    )
    assert "|2023-02-01|2023-12-31|3|2|2|" in stdout


def test_query_writes_result_to_output_path(spark, run, tiny_extracts, tmp_path):
    output_path = tmp_path / "prices"
    stdout = run(
        "query", "product_price_lookup", tiny_extracts, "--output", output_path
    )
    assert "|tumbler|product0|10.0|2023-01-01|" in stdout
    assert spark.read.parquet(str(output_path)).count() == 10


def test_user_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["daily", str(tmp_path), "--product", "teapot"]) == 1
    assert "Unknown product 'teapot'" in capsys.readouterr().err
    for command in ("silver", "report"):
        assert main([command, str(tmp_path)]) == 1
        assert "There is no table at" in capsys.readouterr().err


def test_import_does_not_overwrite_populated_lake(tiny_lake, tiny_extracts, capsys):
    root = str(Path(tiny_lake.bronze_root).parent)
    files = list_data_files(root)
    assert main(["import", root, tiny_extracts]) == 1
    assert "already holds clickstream" in capsys.readouterr().err
    assert list_data_files(root) == files
