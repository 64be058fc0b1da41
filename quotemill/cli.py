"""Load market quotes into a warehouse, publish leaderboards and run ready-made queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from quotemill import flows
from quotemill.functions.fields import EXTENDED_VOLUME_UNITS, US_REGIONS, VOLUME_UNITS
from quotemill.ingest.caps import MARKET_CAPS, MAX_CAP_AGE
from quotemill.ingest.freshness import build_freshness_report, get_table_modified_time
from quotemill.ingest.poller import poll
from quotemill.ingest.quotes import RAW_QUOTES
from quotemill.marts.history import RANK_HISTORY, backfill_rank_history
from quotemill.operators.scratch import clear_scratch
from quotemill.plans.catalog import QUERIES
from quotemill.session import build_session
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Warehouse
from quotemill.staging.model import STAGED_QUOTES, StagingRules
from quotemill.streaming import activity, bars, loads
from quotemill.streaming.runner import Schedule

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_SOURCE_TABLES = {spec.name: spec for spec in (RAW_QUOTES, MARKET_CAPS)}
_FORMATS = ("parquet", "json")
_STREAMS = ("replies", "staging", "high-water", "bars", "activity", "movers")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its scratch files."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    try:
        options.run(build_session(f"quotemill {options.command}"), options)
    finally:
        clear_scratch()


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed ``run`` attribute holds the subcommand's handler."""
    warehouse, landing, staging = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="keep one table elsewhere",
    )
    warehouse.add_argument(
        "--schema-prefix", help="of the views; default: made from the folder"
    )
    landing.add_argument(
        "--landing", required=True, help="folder of the landed input tables"
    )
    landing.add_argument("--format", choices=_FORMATS, default="parquet")
    staging.add_argument(
        "--rebuild", action="store_true", help="stage all quotes afresh"
    )
    staging.add_argument(
        "--strict", action="store_true", help="fail on unreadable fields"
    )
    staging.add_argument(
        "--states", type=Path, help="file with one US region name per line"
    )
    staging.add_argument(
        "--all-units", action="store_true", help="also read B, T and bare volumes"
    )

    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made queries.")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--output", help="new folder for the result as Parquet")
    adopt = add_command("adopt", _run_adopt, warehouse)
    adopt.add_argument("table", choices=_SOURCE_TABLES)
    adopt.add_argument("path")
    add_command("poll", _run_poll, landing, warehouse)
    add_command("stage", _run_stage, warehouse, staging)
    transform = add_command("transform", _run_transform, warehouse, staging)
    transform.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    transform.add_argument(
        "--calendar-year",
        action="store_true",
        help="months and quarters ignore the ISO year",
    )
    backfill = add_command("backfill", _run_backfill, warehouse)
    backfill.add_argument(
        "dates", nargs="*", type=date.fromisoformat, help="default: all"
    )
    add_command("freshness", _run_freshness, warehouse).add_argument(
        "--max-age", default=MAX_CAP_AGE
    )
    add_command("live", _run_live, landing, warehouse)
    stream = add_command("stream", _run_stream, warehouse)
    stream.add_argument(
        "--landing", help="read landed files; default: the warehouse's raw quotes"
    )
    stream.add_argument("--format", choices=_FORMATS, default="parquet")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help='such as "30 minutes"; default: catch up and stop'
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query and show or store its result."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run_adopt(spark: SparkSession, options: Options) -> None:
    """Start a source table as a copy of existing Parquet files."""
    _build_warehouse(spark, options).table(_SOURCE_TABLES[options.table]).adopt(
        options.path
    )


def _run_poll(spark: SparkSession, options: Options) -> None:
    """Load the landed poll runs and refresh stale market caps."""
    runs = poll(
        Inputs(spark, options.landing, options.format), _build_warehouse(spark, options)
    )
    runs.groupBy("status").count().show()


def _run_stage(spark: SparkSession, options: Options) -> None:
    """Bring the staged table up to date."""
    flows.stage(
        _build_warehouse(spark, options), options.rebuild, _build_staging_rules(options)
    )


def _run_transform(spark: SparkSession, options: Options) -> None:
    """Stage, then publish the fifteen leaderboard views and print their names."""
    view_names = flows.transform(
        _build_warehouse(spark, options),
        options.as_of,
        options.rebuild,
        _build_staging_rules(options),
        iso_year=not options.calendar_year,
    )
    print(*view_names, sep="\n")


def _run_backfill(spark: SparkSession, options: Options) -> None:
    """Write the daily rank history for some dates or for all."""
    warehouse = _build_warehouse(spark, options)
    dates = options.dates or None
    staged_df = warehouse.table(STAGED_QUOTES).read(dates)
    backfill_rank_history(staged_df, warehouse.table(RANK_HISTORY), dates)


def _run_freshness(spark: SparkSession, options: Options) -> None:
    """Tell whether the stored tables were loaded recently enough."""
    warehouse = _build_warehouse(spark, options)
    specs = (RAW_QUOTES, MARKET_CAPS, STAGED_QUOTES)
    modified_times = {
        spec.name: get_table_modified_time(warehouse.table(spec)) for spec in specs
    }
    build_freshness_report(
        modified_times, [_get_current_time(spark)], [options.max_age]
    ).show(truncate=False)


def _run_live(spark: SparkSession, options: Options) -> None:
    """Stream new replies through the raw table into staging, bars and the quality report."""
    landing = Inputs(spark, options.landing, options.format)
    flows.run_live(
        landing, _build_warehouse(spark, options), lambda: _get_current_time(spark)
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job; it resumes where it last stopped."""
    landing = Inputs(spark, options.landing, options.format)
    warehouse = _build_warehouse(spark, options)
    schedule = Schedule.of(warehouse, options.job, options.every)
    source = warehouse.table(RAW_QUOTES)
    caps = warehouse.table(MARKET_CAPS)
    if options.landing:
        source_name = "quote_replies" if options.job == "replies" else "raw_quotes"
        source = landing.stream(source_name, options.files_per_batch)
    elif options.job == "replies":
        raise SystemExit("the stream of replies needs --landing")
    match options.job:
        case "replies":
            query = loads.stream_replies(
                source, landing.read("list_pages"), warehouse, schedule
            )
        case "staging":
            query = loads.stream_staging(
                source, caps, warehouse.table(STAGED_QUOTES), schedule
            )
        case "high-water":
            accepted_table = warehouse.table(loads.ACCEPTED_QUOTES)
            query = loads.stream_above_high_water(
                source, caps.read(), accepted_table, schedule
            )
        case "bars":
            query = bars.stream_half_hour_bars(
                source, warehouse.table(bars.HALF_HOUR_BARS), schedule
            )
        case "activity":
            activity_table = warehouse.table(activity.POLL_ACTIVITY)
            query = activity.stream_poll_activity(source, activity_table, schedule)
        case "movers":
            query = bars.stream_daily_movers(source, caps.read(), warehouse, schedule)
    query.awaitTermination()


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, dict(options.location), options.schema_prefix
    )


def _get_current_time(spark: SparkSession) -> datetime:
    return spark.sql("SELECT localtimestamp()").first()[0]


def _build_staging_rules(options: Options) -> StagingRules:
    return StagingRules(
        states=(
            options.states.read_text("utf-8").splitlines()
            if options.states
            else US_REGIONS
        ),
        volume_units=EXTENDED_VOLUME_UNITS if options.all_units else VOLUME_UNITS,
        strict=options.strict,
    )
