"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hazeline.forecasting import ili, pm25
from hazeline.jobs import (
    compaction,
    daily_model,
    nightly,
    pm25_loads,
    range_loads,
    repairs,
    setup,
)
from hazeline.jobs.publish import count_model_rows
from hazeline.jobs.reporting import Reporter
from hazeline.plans.audit import audit_feeds
from hazeline.plans.feeds import FluFeed, WeatherFeed
from hazeline.plans.models import Models
from hazeline.plans.quality import build_assertion_report
from hazeline.plans.screening import SPIKE_LIMIT
from hazeline.queries import get_all_queries
from hazeline.session import build_session
from hazeline.settings import Settings
from hazeline.sources.inputs import Inputs
from hazeline.sources.layout import TIME_UNITS
from hazeline.sources.table import TARGET_FILE_BYTES, TableNotReady
from hazeline.sources.warehouse import FLU, PM25, RAW_TABLES, WEATHER, Warehouse
from hazeline.streaming.catalogue import STREAMS, run_streams
from hazeline.streaming.runner import StreamRunner

log = logging.getLogger("hazeline")

EXIT_FINDINGS, EXIT_REFUSED = 1, 2


@dataclass(frozen=True)
class Run:
    """The Spark session, parsed arguments and settings passed to each command."""

    spark: SparkSession
    args: argparse.Namespace
    settings: Settings

    @property
    def inputs(self) -> Inputs:
        """The input datasets in the ``--inputs`` directory."""
        return Inputs(self.spark, self.args.inputs)

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse in the ``--target`` directory."""
        return Warehouse(self.spark, self.args.target, self.args.partition_unit)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _terms(text: str) -> tuple[str, ...]:
    return tuple(term.strip() for term in text.split(",") if term.strip())


# Maps each ``Settings`` field to its parser and help text. Every command accepts these as options.
_SETTINGS = {
    "run_time": (
        _instant,
        "the instant that stands for now, in UTC unless it has an offset",
    ),
    "start": (
        date.fromisoformat,
        "first day that the weather and flu tables should cover",
    ),
    "end": (date.fromisoformat, "last such day; the run's date by default"),
    "weeks_per_chunk": (int, "most weeks in one flu request"),
    "sensors_per_box": (int, "how many sensors the sweep picks in each box"),
    "lookback_hours": (int, "age up to which a reading counts as recent"),
    "fallback_days": (int, "age up to which an older reading is still used"),
    "excluded_site_terms": (
        _terms,
        "comma-separated words that exclude a site from the sweep",
    ),
    "region_label": (str, "weather label of the region that the daily models describe"),
    "weather_zone": (str, "time zone of the weather feed's days"),
    "calendar_weeks": (int, "how far back the week calendar reaches"),
    "silver_schema": (str, "catalog schema of the silver models"),
    "gold_schema": (str, "catalog schema of the gold models"),
    "sensor_buckets": (int, "partitions of the table of current conditions"),
}

_ARGUMENTS = {
    "--inputs": {"required": True, "help": "folder of settings lists and landed data"},
    "--target": {"required": True, "help": "warehouse folder"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--cutoff-week": {
        "required": True,
        "type": int,
        "help": "first week, as YYYYWW, that is held out from fitting",
    },
    "--cutoff-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day that is held out from fitting",
    },
    "--first-week": {
        "required": True,
        "type": int,
        "help": "first week, as YYYYWW, to forecast from",
    },
    "--file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES // 2**20,
        "help": "file size to aim at",
    },
    "--spike-limit": {
        "type": float,
        "default": SPIKE_LIMIT,
        "help": "most that a reading may exceed its local median",
    },
    "--interval": {
        "help": 'keep running and look for new files this often, such as "5 minutes"'
    },
    "--output": {
        "help": "new folder to write the whole result to, instead of showing its first rows"
    },
    "tables": {
        "nargs": "+",
        "choices": list(STREAMS),
        "help": "the tables to keep current",
    },
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
}

Command = Callable[[Run], int | None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name that accepts the given ``_ARGUMENTS`` entries."""

    def register(func: Command) -> Command:
        _COMMANDS[func] = arguments
        return func

    return register


@_register_command("--target")
def setup_tables(run: Run) -> int:
    """Create the raw tables, or reconcile existing ones. Exits with 1 on a type conflict."""
    report = setup.reconcile_raw_tables(run.warehouse)
    report.show(1000, truncate=False)
    return 0 if report.where("NOT applied").isEmpty() else EXIT_FINDINGS


@_register_command("--inputs", "--target")
def import_tables(run: Run) -> None:
    """Replace the content of the raw tables by the exports in the input folder."""
    setup.import_tables(run.inputs, run.warehouse)


@_register_command("--inputs", "--target")
def run_night(run: Run) -> int:
    """Load the three feeds, publish the models and check them. Exits with 1 if an assertion fails."""
    report = nightly.run_nightly_pipeline(run.inputs, run.warehouse, run.settings)
    report.show(truncate=False)
    return 0 if report.where("failures > 0").isEmpty() else EXIT_FINDINGS


@_register_command("--inputs", "--target")
def ingest_weather(run: Run) -> None:
    """Fill the listed points' missing days from landed responses."""
    nightly.ingest_weather(run.inputs, run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def ingest_flu(run: Run) -> None:
    """Fill the listed regions' missing weeks from landed responses."""
    nightly.ingest_flu(run.inputs, run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def ingest_pm25(run: Run) -> None:
    """Merge the latest reading of each sensor picked for a box."""
    nightly.ingest_pm25(run.inputs, run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def upsert_weather(run: Run) -> None:
    """Merge all landed weather responses, revisions included."""
    range_loads.upsert_responses(
        WeatherFeed(run.inputs),
        run.inputs["weather_payloads"],
        run.warehouse,
        run.settings,
    )


@_register_command("--inputs", "--target")
def upsert_flu(run: Run) -> None:
    """Merge all landed flu responses, revisions included."""
    range_loads.upsert_responses(
        FluFeed(run.inputs), run.inputs["flu_payloads"], run.warehouse, run.settings
    )


@_register_command("--inputs", "--target")
def upsert_pm25(run: Run) -> None:
    """Merge the staged readings."""
    staged = pm25_loads.stage_as_json_lines(run.inputs["pm25_staging"], run.warehouse)
    pm25_loads.upsert_staged_readings(staged, run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def backfill_pm25(run: Run) -> None:
    """Merge the full landed history of all known sensors."""
    pm25_loads.backfill_history(run.inputs["aq_payloads"], run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def run_requests(run: Run) -> None:
    """Fill the missing days and weeks of the operators' backfill requests from landed responses."""
    range_loads.process_backfill_requests(run.inputs, run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def publish_models(run: Run) -> None:
    """Publish the silver and gold models over the raw tables."""
    count_model_rows(
        nightly.publish_warehouse(run.inputs, run.warehouse, run.settings)
    ).show(truncate=False)


@_register_command("--inputs", "--target")
def check_models(run: Run) -> int:
    """Run the declared assertions. Exits with 1 if any fails."""
    raw_tables = {
        spec.name: run.warehouse.table(spec).read() for spec in RAW_TABLES.values()
    }
    models = Models(
        run.spark, raw_tables | {"flu_regions": run.inputs["flu_regions"]}, run.settings
    )
    report = build_assertion_report(models, run.inputs["flu_regions"])
    report = Reporter("check_models", run.warehouse, run.settings).write(
        "assertions", report
    )
    report.orderBy("model", "column_name", "check_name").show(1000, truncate=False)
    return 0 if report.where("NOT passed").isEmpty() else EXIT_FINDINGS


@_register_command("--target")
def rebuild_daily(run: Run) -> None:
    """Store the daily PM2.5 model as a table, computed from all readings."""
    daily_model.rebuild_daily(run.warehouse, run.settings)


@_register_command("--inputs", "--target")
def refresh_daily(run: Run) -> None:
    """Merge the staged readings and update their site-days in the stored daily model."""
    daily_model.load_and_refresh(
        run.inputs["pm25_staging"], run.warehouse, run.settings
    )


@_register_command("--target", "--file-mb")
def compact_tables(run: Run) -> None:
    """Join the small files in the raw tables' partitions: all of them, unless --start or --end is given."""
    date_bounds = {bound: vars(run.args).get(bound) for bound in ("start", "end")}
    compaction.compact_raw_tables(
        run.warehouse, run.settings, file_bytes=run.args.file_mb * 2**20, **date_bounds
    )


@_register_command("--inputs", "--target")
def audit_tables(run: Run) -> int:
    """Compare the raw tables with what has landed. Exits with 1 if a row is absent or differs."""
    raw_tables = {
        spec.name: run.warehouse.table(spec).read() for spec in RAW_TABLES.values()
    }
    findings = Reporter("audit_tables", run.warehouse, run.settings).write(
        "findings", audit_feeds(run.inputs, raw_tables)
    )
    return 0 if findings.isEmpty() else EXIT_FINDINGS


@_register_command("--target", "--spike-limit")
def screen_pm25(run: Run) -> None:
    """Write a copy of the raw readings in one unit, and quarantine incomplete, negative and spiking ones."""
    repairs.screen_readings(
        run.warehouse.table(PM25).read(),
        run.warehouse,
        run.settings,
        run.args.spike_limit,
    )


@_register_command("--inputs", "--target")
def migrate_flu(run: Run) -> None:
    """Add the legacy flu history to the raw flu table."""
    repairs.migrate_legacy(run.inputs["flu_legacy"], run.warehouse, run.settings)


@_register_command("--target")
def dedupe_pm25(run: Run) -> None:
    """Write a copy of the raw readings with one row per key."""
    repairs.write_deduplicated_readings(
        run.warehouse.table(PM25).read(), run.warehouse, run.settings
    )


@_register_command("tables", "--inputs", "--target", "--interval")
def stream(run: Run) -> None:
    """Bring tables up to date with the files that have landed since their stream last ran."""
    run_streams(
        run.args.tables,
        run.inputs,
        StreamRunner(run.warehouse, run.args.interval),
        run.settings,
    )


@_register_command("--inputs", "--target", "--model", "--cutoff-week")
def train_flu(run: Run) -> None:
    """Fit and save the flu models, and report their errors on the held-out weeks."""
    ili.train(
        _build_flu_origins(run),
        run.args.cutoff_week,
        run.args.model,
        run.warehouse,
        run.settings,
    )


@_register_command("--inputs", "--target", "--model", "--first-week")
def forecast_flu(run: Run) -> None:
    """Forecast flu one to four weeks ahead with saved models."""
    ili.score(
        _build_flu_origins(run), run.args.first_week, run.args.model, run.warehouse
    )


@_register_command("--target", "--model", "--cutoff-date")
def forecast_pm25(run: Run) -> None:
    """Fit and save the next-day PM2.5 model, and forecast the held-out days."""
    examples = pm25.build_training_examples(
        run.warehouse.table(PM25).read(), run.warehouse.table(WEATHER).read()
    )
    pm25.train_and_forecast(
        examples, run.args.cutoff_date, run.args.model, run.warehouse, run.settings
    )


@_register_command("name", "--inputs", "--output")
def query(run: Run) -> None:
    """Run one of the named queries on an input folder, which is left unchanged."""
    query_func = get_all_queries()[run.args.name]
    extra_args = (
        [run.settings] if "settings" in inspect.signature(query_func).parameters else []
    )
    result = query_func(run.spark, run.args.inputs, *extra_args)
    if run.args.output:
        result.write.parquet(run.args.output)
    else:
        result.show(truncate=40)


def _build_flu_origins(run: Run) -> DataFrame:
    flu = run.warehouse.table(FLU).read()
    weather = run.warehouse.table(WEATHER).read()
    return ili.build_origins(flu, run.inputs["flu_regions"], weather)


def _format_query_list() -> str:
    lines = (
        f"  {name:26}{func.__doc__.splitlines()[0]}"
        for name, func in get_all_queries().items()
    )
    return "\n".join(["queries:", *lines])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Weather, air-quality and flu data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, arguments in _COMMANDS.items():
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=func.__doc__,
            description=func.__doc__,
            epilog=_format_query_list() if func is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=func)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if "--target" in arguments:
            subparser.add_argument(
                "--partition-unit",
                choices=list(TIME_UNITS),
                help="lay the tables out by this unit",
            )
        settings_group = subparser.add_argument_group("settings")
        for setting, (arg_type, help_text) in _SETTINGS.items():
            settings_group.add_argument(
                "--" + setting.replace("_", "-"),
                type=arg_type,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0, ``EXIT_FINDINGS``, or ``EXIT_REFUSED`` for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = Settings(
            **{name: value for name, value in vars(args).items() if name in _SETTINGS}
        )
        spark = SparkSession.getActiveSession() or build_session(
            f"hazeline {args.function.__name__}"
        )
        return args.function(Run(spark, args, settings)) or 0
    except (ValueError, FileNotFoundError, TableNotReady) as error:
        log.error("refused: %s", error)
        return EXIT_REFUSED
