"""Tests for the command-line interface."""

import pytest

from hazeline.cli import EXIT_FINDINGS, EXIT_REFUSED, main
from hazeline.forecasting.ili import ILI_FORECASTS
from hazeline.jobs.daily_model import PM25_DAILY
from hazeline.sources.warehouse import FLU, PM25, WEATHER
from hazeline.streaming.aggregates import FETCH_HEALTH
from tests.builders import make_nightly_inputs, table, collect_sorted_tuples


@pytest.fixture
def run(tmp_path, warehouse):
    placeholder_args = {
        "IN": ["--inputs", make_nightly_inputs(tmp_path / "inputs").folder],
        "OUT": ["--target", warehouse.root],
    }

    def run_command(command):
        args = [
            arg
            for token in command.split()
            for arg in placeholder_args.get(token, [token])
        ]
        return main([*args, "--run-time", "2024-01-10T09:00", "--start", "2024-01-01"])

    return run_command


def test_nightly_run_exits_with_findings_only_when_an_assertion_fails(run, warehouse):
    commands = [
        "setup-tables OUT --partition-unit month",
        "check-models IN OUT",
        "run-night IN OUT --end 2024-01-07",
    ]
    assert list(map(run, commands)) == [0, 0, 0]
    assert [run("run-night IN OUT"), run("check-models IN OUT")] == [
        EXIT_FINDINGS,
        EXIT_FINDINGS,
    ]
    assert [warehouse.table(spec).read().count() for spec in (WEATHER, FLU, PM25)] == [
        3,
        2,
        2,
    ]
    assert warehouse.table(WEATHER).partitioning.unit == "month"


def test_remaining_jobs_succeed_in_sequence(run, warehouse, tmp_path):
    load_commands = "import-tables ingest-weather ingest-flu ingest-pm25 upsert-weather upsert-flu backfill-pm25 migrate-flu"
    commands = [f"{subcommand} IN OUT" for subcommand in load_commands.split()] + [
        "run-requests IN OUT",
        "rebuild-daily OUT",
        "refresh-daily IN OUT",
        "upsert-pm25 IN OUT",
        "dedupe-pm25 OUT",
        "screen-pm25 OUT",
        "audit-tables IN OUT",
        "compact-tables OUT",
        "publish-models IN OUT",
        "stream fetch_health IN OUT",
        f"train-flu IN OUT --model {tmp_path}/flu --cutoff-week 202402",
        f"forecast-flu IN OUT --model {tmp_path}/flu --first-week 202401",
        f"forecast-pm25 OUT --model {tmp_path}/pm25 --cutoff-date 2024-01-01",
    ]
    assert {command: run(command) for command in commands} == dict.fromkeys(commands, 0)
    assert collect_sorted_tuples(warehouse.table(PM25_DAILY).read(), "pm25_avg") == [
        (4.0,),
        (6.0,),
        (8.0,),
    ]
    assert [
        warehouse.table(spec).read().count() for spec in (FETCH_HEALTH, ILI_FORECASTS)
    ] == [3, 4]


def test_query_uses_command_line_options(run, spark, tmp_path):
    assert (
        run(
            f"query flu_gap_ranges IN --end 2024-01-31 --weeks-per-chunk 3 --output {tmp_path}/result"
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        ("ca", 202402, 202404, 3),
        ("ca", 202405, 202405, 1),
    ]


def test_invalid_date_range_and_type_conflicts_exit_with_error_code(run, warehouse):
    assert run("ingest-weather IN OUT --end 2023-01-01") == EXIT_REFUSED
    table("flu_legacy", {"region": "ca"}).write.parquet(warehouse.table(FLU).path)
    assert [run("setup-tables OUT"), run("ingest-flu IN OUT")] == [
        EXIT_FINDINGS,
        EXIT_REFUSED,
    ]
