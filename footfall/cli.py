"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Exits with status 1 if a feed failed for an entire day, so that a scheduler can trigger an alert.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from footfall import catalog
from footfall.functions.dates import days_between
from footfall.jobs import (
    cleaning,
    daily,
    fetch,
    outlook,
    seeds,
    transform,
    visits,
    weather,
)
from footfall.plans.marts import aggregate_district_daily
from footfall.session import build_session
from footfall.sources.feed_client import FeedService
from footfall.sources.history_store import open_history, publish_history
from footfall.sources.inputs import Inputs
from footfall.storage.tables import DailyTable
from footfall.storage.warehouse import Warehouse
from footfall.streaming import ingest, live_fact, refresh, summaries
from footfall.streaming.landing import LandingZone

log = logging.getLogger(__name__)

# Maps each stream name to its start function and its landing zones, in argument order.
STREAMS = {
    "refresh": (refresh.start_refresh, ("weather", "visits")),
    "live-fact": (live_fact.start_live_fact, ("weather", "visits")),
    "forecast-ingest": (ingest.start_forecast_ingest, ("answers",)),
    "visitor-ingest": (ingest.start_visitor_ingest, ("pages",)),
    "visit-dedup": (ingest.start_visit_dedup, ("visits",)),
    "forecast-board": (summaries.start_latest_forecasts, ("weather",)),
    "weekly-weather": (summaries.start_weekly_weather, ("weather",)),
    "rain-spells": (summaries.start_rain_spells, ("weather",)),
}

_OPTIONS = {
    "folder": {},
    "statement": {"help": "a Spark SQL query, such as 'SELECT * FROM district_total'"},
    "--start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day, as 2024-06-01",
    },
    "--end": {"type": date.fromisoformat, "help": "last day; by default the first"},
    "--before": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "use only earlier days; by default all",
    },
    "--history": {"required": True, "help": "folder of the visitor history CSV files"},
    "--incremental": {
        "action": "store_true",
        "help": "load only what is new in the history, not all of it",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a history line that can't be loaded",
    },
    "--integer-means": {
        "action": argparse.BooleanOptionalAction,
        "help": "cut means of integers; default: as before",
    },
    "--visitor-url": {
        "required": True,
        "help": "its key is read from FOOTFALL_VISITOR_KEY",
    },
    "--forecast-url": {
        "required": True,
        "help": "its key is read from FOOTFALL_FORECAST_KEY",
    },
    "--output": {
        "help": "new Parquet folder for the result; by default its first rows are printed"
    },
    "--interval": {
        "help": "keep running with this trigger, as '5 minutes'; by default stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "read at most this many files of each folder at a time",
    },
}
_PERIOD = ("--start", "--end")
_PARAMETER_TYPES = {int: int, float: float, date: date.fromisoformat}
_MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace
FailedDays = list[date] | None
Command = Callable[[Warehouse, Options], FailedDays]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "start" in options:
        options.end = options.end or options.start
        if options.end < options.start:
            parser.error("--end lies before --start")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    failed_days = options.run(Warehouse(build_session(), options.warehouse), options)
    if failed_days:
        log.error("a feed delivered nothing for %s", ", ".join(map(str, failed_days)))
    return 1 if failed_days else 0


# Ingestion commands


def _import_tables(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the raw tables, current counts and lookups with the Parquet tables in a data folder."""
    inputs = Inputs.read(warehouse.spark, options.folder)
    warehouse.import_inputs(inputs)
    visits.store_current_counts(warehouse, inputs.visits)


def _load_seeds(warehouse: Warehouse, options: Options) -> None:
    """Load provinces.csv, districts.csv and spots.csv from a folder, then transform."""
    seeds.reseed_and_transform(
        warehouse, seeds.read_seeds(warehouse.spark, options.folder)
    )


def _fetch(warehouse: Warehouse, options: Options) -> None:
    """Fetch data missing from the response logs for the date range from both services."""
    visitor_service = FeedService(
        options.visitor_url, _get_access_key("FOOTFALL_VISITOR_KEY")
    )
    forecast_service = FeedService(
        options.forecast_url, _get_access_key("FOOTFALL_FORECAST_KEY")
    )
    fetch.fetch_feeds(
        warehouse, visitor_service, forecast_service, options.start, options.end
    )


def _ingest_visits(warehouse: Warehouse, options: Options) -> FailedDays:
    """Add logged visitor fetches in the date range to the history and reload the raw visitor table."""
    pages = _read_response_log(warehouse.visitor_pages, options)
    return visits.ingest_visits(
        warehouse,
        pages,
        options.history,
        options.start,
        options.end,
        options.incremental,
    )


def _ingest_weather(warehouse: Warehouse, options: Options) -> FailedDays:
    """Append logged forecast runs in the date range to the raw weather table."""
    return weather.ingest_weather(
        warehouse,
        _read_response_log(warehouse.forecast_responses, options),
        options.start,
        options.end,
    )


def _daily(warehouse: Warehouse, options: Options) -> FailedDays:
    """Ingest both feeds for the date range, then run the transform."""
    pages = _read_response_log(warehouse.visitor_pages, options)
    responses = _read_response_log(warehouse.forecast_responses, options)
    result = daily.daily_refresh(
        warehouse,
        pages,
        responses,
        options.history,
        options.start,
        options.end,
        options.incremental,
    )
    return sorted({*result.days_without_visits, *result.failed_forecast_runs})


def _merge_counts(warehouse: Warehouse, options: Options) -> None:
    """Upsert logged visitor fetches in the date range into the current counts."""
    visits.merge_refetched(
        warehouse, _read_response_log(warehouse.visitor_pages, options)
    )


def _replace_days(warehouse: Warehouse, options: Options) -> None:
    """Overwrite entire days of the raw visitor table with the logged fetches in the date range."""
    load_id = f"rerun-{options.start}-{options.end}"
    visits.replace_visit_days(
        warehouse, _read_response_log(warehouse.visitor_pages, options), load_id
    )


def _reload_visits(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the raw visitor table from the history."""
    visits.reload_visits(warehouse, options.history, options.strict)


def _recover(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the raw visitor table from the history, then run the transform."""
    daily.recover_failed_load(warehouse, options.history, options.strict)


# Transformation commands


def _transform(warehouse: Warehouse, options: Options) -> None:
    """Load new days into the fact table and refresh the dimension and marts."""
    transform.transform(warehouse, integer_means=options.integer_means)


def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Recompute the date range so that the fact table and marts include late-arriving rows."""
    transform.backfill(warehouse, options.start, options.end)


def _catch_up(warehouse: Warehouse, options: Options) -> None:
    """Recompute only the loaded days in the date range that have late-arriving or revised rows."""
    transform.catch_up(warehouse, days_between(options.start, options.end))


def _rebuild(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the dimension, fact table and marts from scratch."""
    transform.rebuild(warehouse)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact the small files left by appends in the date range."""
    warehouse.compact(days_between(options.start, options.end))


def _clean(warehouse: Warehouse, options: Options) -> None:
    """Write a data folder's daily district data without duplicates or sentinel values, and quarantine invalid rows."""
    cleaning.clean_and_join(warehouse, Inputs.read(warehouse.spark, options.folder))


def _train_outlook(warehouse: Warehouse, options: Options) -> None:
    """Train the visitor model on the stored mart and save it."""
    outlook.train_outlook(
        warehouse,
        aggregate_district_daily(warehouse.district_total.read()),
        options.before,
    )


def _outlook(warehouse: Warehouse, options: Options) -> None:
    """Score the forecasts in the date range with the saved model and write the predicted visitor counts."""
    forecasts = warehouse.weather.read(days_between(options.start, options.end))
    outlook.score_outlook(
        warehouse, forecasts, warehouse.spots.read(), options.start, options.end
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming query over its landing zones."""
    start_stream, folders = STREAMS[options.name]
    landing_zones = [
        LandingZone(getattr(options, folder), options.files_per_batch)
        for folder in folders
    ]
    start_stream(warehouse, *landing_zones, options.interval).awaitTermination()


# Export and query commands


def _export_history(warehouse: Warehouse, options: Options) -> None:
    """Export the raw visitor table to a folder as history CSV files, replacing the files it was loaded from."""
    visits.export_visits(warehouse, options.folder)


def _publish_history(warehouse: Warehouse, options: Options) -> None:
    """Publish the history to a location that lacks atomic renames, such as an object store."""
    publish_history(open_history(warehouse.spark, options.history), options.folder)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run a SQL query against the warehouse tables, each registered as a view of the same name."""
    warehouse.publish_views()
    _output_result(warehouse.spark.sql(options.statement), options)


def _run_analysis(warehouse: Warehouse, options: Options) -> None:
    parameters = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_analysis_parameters(options.analysis)
    }
    _output_result(options.analysis.run(warehouse, **parameters), options)


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _read_response_log(table: DailyTable, options: Options) -> DataFrame:
    return table.read(days_between(options.start, options.end))


def _get_access_key(env_var: str) -> str:
    if env_var not in os.environ:
        raise SystemExit(f"set {env_var} to the service's access key")
    return os.environ[env_var]


# Argument parsing


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall",
        description="Maintain a warehouse of visitor counts and weather.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *flags: str, summary: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary or handler.__doc__,
            description=summary or handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return _add_options(subparser, *flags)

    add_command("import-tables", _import_tables, "folder")
    add_command("load-seeds", _load_seeds, "folder")
    add_command("fetch", _fetch, *_PERIOD, "--visitor-url", "--forecast-url")
    add_command("ingest-visits", _ingest_visits, *_PERIOD, "--history", "--incremental")
    add_command("ingest-weather", _ingest_weather, *_PERIOD)
    add_command("daily", _daily, *_PERIOD, "--history", "--incremental")
    add_command("merge-counts", _merge_counts, *_PERIOD)
    add_command("replace-days", _replace_days, *_PERIOD)
    add_command("reload-visits", _reload_visits, "--history", "--strict")
    add_command("recover", _recover, "--history", "--strict")
    add_command("transform", _transform, "--integer-means")
    add_command("backfill", _backfill, *_PERIOD)
    add_command("catch-up", _catch_up, *_PERIOD)
    add_command("rebuild", _rebuild)
    add_command("compact", _compact, *_PERIOD)
    add_command("clean", _clean, "folder")
    add_command("train-outlook", _train_outlook, "--before")
    add_command("outlook", _outlook, *_PERIOD)
    _add_stream_parsers(add_command("stream", _stream))
    add_command("export-history", _export_history, "folder")
    add_command("publish-history", _publish_history, "folder", "--history")
    add_command("sql", _sql, "statement", "--output")
    _add_analysis_parsers(
        add_command(
            "report", _run_analysis, summary="Compute a report from the stored tables."
        ),
        catalog.REPORTS,
    )
    _add_analysis_parsers(
        add_command(
            "audit", _run_analysis, summary="Look for faults in the stored tables."
        ),
        catalog.AUDITS,
    )
    _add_analysis_parsers(
        add_command(
            "learn",
            _run_analysis,
            summary="Fit a model to the stored tables and apply it.",
        ),
        catalog.MODELS,
    )
    return parser


def _add_stream_parsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, (start_stream, folders) in STREAMS.items():
        subparser = subparsers.add_parser(
            name, help=start_stream.__doc__.splitlines()[0]
        )
        _add_options(subparser, "--interval", "--files-per-batch")
        for folder in folders:
            subparser.add_argument(folder, help=f"folder in which {folder} files land")


def _add_analysis_parsers(
    parser: argparse.ArgumentParser, analyses: Mapping[str, catalog.Analysis]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, analysis in analyses.items():
        subparser = subparsers.add_parser(
            name, help=analysis.summary, description=analysis.function.__doc__
        )
        _add_options(subparser, "--output").set_defaults(analysis=analysis)
        for parameter in _get_analysis_parameters(analysis):
            flag = f"--{parameter.name.replace('_', '-')}"
            converter = _PARAMETER_TYPES[parameter.annotation]
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_analysis_parameters(analysis: catalog.Analysis) -> list[inspect.Parameter]:
    """Return the numeric and date parameters of an analysis, which are exposed as CLI options."""
    parameters = inspect.signature(analysis.function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in _PARAMETER_TYPES
    ]


def _add_options(
    parser: argparse.ArgumentParser, *flags: str
) -> argparse.ArgumentParser:
    for flag in flags:
        parser.add_argument(flag, **_OPTIONS[flag])
    return parser
