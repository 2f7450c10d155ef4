"""Command-line interface. See `python -m ridetally --help`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridetally.catalog import discover_jobs
from ridetally.functions.dates import SERVICE_YEARS, YearRange
from ridetally.operators.validation import ValidationError
from ridetally.plans.corrections import restate_tables
from ridetally.plans.exploration import explore
from ridetally.plans.history import hours_as_of
from ridetally.plans.journal import RunOptions
from ridetally.plans.network import write_network_report
from ridetally.plans.refresh import full_refresh, refresh_from_csv
from ridetally.plans.uploads import backfill, refresh_from_files, refresh_from_uploads
from ridetally.plans.warehouse import AMENDED_HOURLY, UPLOADED_HOURLY, Warehouse
from ridetally.schemas import CITY_KEY, STATION_KEY
from ridetally.session import build_session
from ridetally.sources.compaction import TARGET_FILE_BYTES, compact_files
from ridetally.sources.csv_files import read_csv_feed, read_csv_uploads
from ridetally.sources.inputs import CORRECTIONS, RENTALS, UPLOADS
from ridetally.sources.tables import parquet_writer, write_table

log = logging.getLogger(__name__)

GROUPINGS = {"station": STATION_KEY, "city": CITY_KEY, "network": ()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first result rows. Return exit code 1 if validation fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridetally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.action(spark, args).show(args.show, truncate=40)
    except ValidationError as error:
        log.error("%s", error)
        return 1
    return 0


def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the feed or the uploads table of a data folder from CSV files."""
    read_csv, table = (
        (read_csv_uploads, UPLOADS) if args.uploads else (read_csv_feed, RENTALS)
    )
    df = read_csv(spark, args.csv, args.city_id, args.station_id)
    parquet_writer(df, "errorifexists").parquet(table.path(args.data_dir))
    return table.read(spark, args.data_dir).drop("csv_text")


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the hourly, daily and weekly tables."""
    options = RunOptions(args.strict, args.run_id, args.retries, args.retry_delay)
    log.info("if this run fails, resume it with --run-id %s", options.run_id)
    years = YearRange(*args.years)
    if args.csv or args.files:
        refresh = refresh_from_csv if args.csv else refresh_from_files
        station_key = args.city_id, args.station_id
        return refresh(
            spark, args.data_dir, args.tables_dir, options, years, *station_key
        )
    if args.uploads:
        warehouse = Warehouse(spark, args.tables_dir, UPLOADED_HOURLY)
        return refresh_from_uploads(
            warehouse, UPLOADS.read(spark, args.data_dir), options, years
        )
    return full_refresh(spark, args.data_dir, args.tables_dir, options, years)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing hours in the warehouse tables from uploads."""
    warehouse = Warehouse(spark, args.tables_dir, AMENDED_HOURLY)
    return backfill(
        warehouse, UPLOADS.read(spark, args.data_dir), YearRange(*args.years)
    )


def _correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply corrections to the warehouse tables."""
    warehouse = Warehouse(spark, args.tables_dir, AMENDED_HOURLY)
    return restate_tables(warehouse, CORRECTIONS.read(spark, args.data_dir))


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files and merge pending amendments into the warehouse tables."""
    warehouse = Warehouse(spark, args.tables_dir, AMENDED_HOURLY)
    warehouse.for_each_table(lambda table: compact_files(table, args.file_mb << 20))
    return warehouse.manifest()


def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploration report for the warehouse tables."""
    return explore(spark, args.tables_dir, args.report_dir, GROUPINGS[args.by])


def _network_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the network-wide report and list its findings."""
    return write_network_report(spark, args.tables_dir, args.report_dir)


def _as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a point-in-time snapshot of the hourly data from a stored version history."""
    snapshot_df = hours_as_of(spark, args.history_dir, args.moment)
    return (
        write_table(snapshot_df, f"{args.out_dir}/hours_as_of")
        if args.out_dir
        else snapshot_df
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job, report or model shown by `list`."""
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    options = {
        "out_dir": args.out_dir,
        "progress_dir": args.progress_dir,
        "years": YearRange(*args.years),
    }
    result_df = job(
        spark, args.data_dir, **{k: v for k, v in options.items() if k in job_params}
    )
    if args.out_dir and "out_dir" not in job_params:
        return write_table(result_df, f"{args.out_dir}/{args.name}")
    return result_df


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ridetally")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every job, report and model.")

    def add_command(
        name: str, action: Callable, *path_args: str, with_years: bool = False
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for path_arg in path_args:
            sub.add_argument(path_arg)
        sub.add_argument("--show", type=int, default=20, help="result rows to print")
        if with_years:
            sub.add_argument(
                "--years",
                type=int,
                nargs=2,
                default=SERVICE_YEARS,
                metavar=("FIRST", "LAST"),
            )
        return sub

    def add_station_args(sub: ArgumentParser) -> ArgumentParser:
        for option in ("--city-id", "--station-id"):
            sub.add_argument(
                option, type=int, default=1, help="the sender of the CSV files"
            )
        return sub

    sub = add_station_args(add_command("import-csv", _import_csv, "csv", "data_dir"))
    sub.add_argument(
        "--uploads", action="store_true", help="keep files whole, to be judged later"
    )

    sub = add_station_args(
        add_command("refresh", _refresh, "data_dir", "tables_dir", with_years=True)
    )
    source = sub.add_mutually_exclusive_group()
    source.add_argument(
        "--uploads", action="store_true", help="load the uploads, not the feed"
    )
    source.add_argument(
        "--csv", action="store_true", help="data_dir is a CSV file or folder"
    )
    source.add_argument(
        "--files", action="store_true", help="like --csv, but skip broken files"
    )
    sub.add_argument(
        "--strict", action="store_true", help="write nothing if a source is rejected"
    )
    sub.add_argument(
        "--run-id", default=RunOptions().run_id, help="a failed run's id resumes it"
    )
    sub.add_argument("--retries", type=int, default=RunOptions.retries)
    sub.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    add_command("backfill", _backfill, "data_dir", "tables_dir", with_years=True)
    add_command("correct", _correct, "data_dir", "tables_dir")

    sub = add_command("compact", _compact, "tables_dir")
    sub.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="file size to aim for",
    )

    sub = add_command("as-of", _as_of, "history_dir")
    sub.add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2012-07-01T00:00"
    )
    sub.add_argument("--out-dir", help="where to store the hours")

    sub = add_command("network-report", _network_report, "tables_dir")
    sub.add_argument("--report-dir")

    sub = add_command("explore", _explore, "tables_dir")
    sub.add_argument("--report-dir")
    sub.add_argument("--by", choices=GROUPINGS, default="station")

    sub = add_command("run", _run, with_years=True)
    sub.add_argument("name", choices=discover_jobs(), metavar="name")
    sub.add_argument("data_dir")
    sub.add_argument("--out-dir", help="where to store the results")
    sub.add_argument("--progress-dir", help="where a streaming job keeps its place")
    return parser
