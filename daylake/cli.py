"""Run the daily lake jobs. The exit status is 1 if an item failed, and 2 for bad arguments."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.jobs import (
    backfills,
    copying,
    daily_loads,
    feeds,
    layout,
    manifest_loads,
    trusted,
)
from daylake.operators.keyed import rename_key_columns
from daylake.plans import (
    datasets,
    event_files,
    events,
    extracts,
    invoices,
    objects,
    steps,
    streams,
)
from daylake.runtime import materialize_at, create_small_df, temporary_scratch
from daylake.schemas import (
    DEFAULT_ENVIRONMENT,
    DESTINATION_COLUMNS,
    ENVIRONMENTS,
    OBJECT_COLUMNS,
    SOURCE_COLUMNS,
)
from daylake.sources import folders
from daylake.sources.config import read_config
from daylake.sources.datasets import SeparateSource, Sources
from daylake.sources.object_store import ObjectStore
from daylake.sources.warehouse import Warehouse
from daylake.streaming.ingest import ingest_incremental

PLANS = {
    name: plan
    for module in (
        datasets,
        event_files,
        events,
        extracts,
        invoices,
        objects,
        steps,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

FAILURE_OUTCOMES = (
    "failed",
    "invalid",
    "malformed",
    "rejected",
    "bad_entry",
    "missing_source",
    "no_source",
)

Arguments = argparse.Namespace


def run_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract, land and load one day of every feed in a config."""
    return feeds.extract_and_load(spark, args.env, args.run_date, args.config)


def run_datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the datasets of a manifest into their trusted tables."""
    config = read_config(spark, args.config, args.env)
    by_kind = {
        kind: SeparateSource(**source) for kind, source in config["sources"].items()
    }
    sources = Sources(by_kind.pop("default"), by_kind)
    warehouse = Warehouse(config["trusted"])
    today = datetime.now(UTC) + timedelta(hours=dates.BUSINESS_OFFSET_HOURS)
    job = (spark, args.env, args.run_date or today.date(), config["manifest"], sources)
    if args.stop_on_failure:
        if "rules" in config or args.only:
            raise ValueError(
                "--stop-on-failure goes with neither --only nor a config with rules"
            )
        return manifest_loads.load_until_failure(*job, warehouse, config["progress"])
    if "rules" in config:
        rule_book = trusted.RuleBook(config["rules"])
        return trusted.promote_datasets(*job, rule_book, warehouse, names=args.only)
    return manifest_loads.load_datasets(*job, warehouse, names=args.only)


def run_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landed files of the day before a run date."""
    ingest = (
        daily_loads.ingest_csv_daily
        if args.format == "csv"
        else daily_loads.ingest_json_daily
    )
    job = (spark, args.landing, args.table, args.run_date, args.schema, args.on_empty)
    return ingest(*job, merge_small_files=args.merge_small_files)


def run_backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload a range of days from the landed files."""
    job = (
        spark,
        args.format,
        args.landing,
        args.table,
        args.first_day,
        args.last_day,
        args.schema,
    )
    if args.progress:
        return backfills.resumable_backfill(
            *job, args.progress, merge_small_files=args.merge_small_files
        )
    return backfills.backfill(*job, merge_small_files=args.merge_small_files)


def run_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload the days of a range whose landed files have changed."""
    job = (
        spark,
        args.format,
        args.landing,
        args.table,
        args.first_day,
        args.last_day,
        args.schema,
    )
    return backfills.reload_changed_days(
        *job, args.progress, merge_small_files=args.merge_small_files
    )


def run_follow(spark: SparkSession, args: Arguments) -> None:
    """Append newly landed files to a table, each of them once."""
    job = (
        spark,
        args.format,
        args.landing,
        args.table,
        args.schema,
        args.checkpoint,
        args.every,
    )
    ingest_incremental(
        *job, args.merge_small_files, args.max_bytes_per_batch
    ).awaitTermination()


def run_compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a table's small files."""
    return layout.compact_partitions(spark, args.table)


def run_upload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a file, or all files below a folder, from a path that the executors can read."""
    store, (bucket, key) = ObjectStore.at(spark, args.store), args.to
    if key.endswith("/"):
        return store.upload_folder(spark, args.path, bucket, prefix=key)
    path = folders.qualify_path(spark, args.path)
    return store.upload(
        _single_row_df(spark, (*OBJECT_COLUMNS, "path"), (bucket, key, path))
    )


def run_copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy one object."""
    pair = _single_row_df(
        spark, (*SOURCE_COLUMNS, *DESTINATION_COLUMNS), (*args.source, *args.to)
    )
    return ObjectStore.at(spark, args.store).copy(pair)


def run_copies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Carry out a Parquet table of copy requests."""
    store = ObjectStore.at(spark, args.store)
    requests = spark.read.parquet(args.requests)
    present = store.existing(
        rename_key_columns(
            requests.select(*SOURCE_COLUMNS), SOURCE_COLUMNS, OBJECT_COLUMNS
        )
    )
    job = copying.replay_copies if args.in_order else copying.copy_objects
    return job(requests, store, present)


def run_sync(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy what one bucket lacks from another."""
    return copying.sync_buckets(
        spark, ObjectStore.at(spark, args.store), args.source, args.target
    )


def run_plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made plan over a folder of exported tables."""
    plan = PLANS[args.name]
    options = dict(args.options)
    known = list(inspect.signature(plan).parameters)[2:]
    if options.keys() - known:
        raise ValueError(
            f"the options of {args.name} are: {', '.join(known) or 'none'}"
        )
    return plan(spark, args.data_dir, **options)


def build_parser() -> argparse.ArgumentParser:
    """The command line, with a command for each ``run_`` function."""
    parser = argparse.ArgumentParser(prog="daylake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = {"type": _day, "metavar": "D/M/YYYY"}
    an_object = {"type": _object_name, "metavar": "BUCKET/KEY"}

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.add_argument(
            "--report", help="a new folder for the whole result, as Parquet"
        )
        sub.set_defaults(run=run)
        return sub

    def configured(run: Callable) -> argparse.ArgumentParser:
        sub = command(run)
        sub.add_argument("--env", choices=ENVIRONMENTS, default=DEFAULT_ENVIRONMENT)
        sub.add_argument("--run-date", "--data_atualizacao", **day)
        sub.add_argument("--config", "--arquivo_config", required=True)
        return sub

    def from_landing(run: Callable) -> argparse.ArgumentParser:
        sub = command(run)
        sub.add_argument("format", choices=backfills.LOADERS)
        sub.add_argument(
            "--landing", required=True, help="the files' path, with {day} in it"
        )
        sub.add_argument("--table", required=True)
        sub.add_argument(
            "--schema", required=run is run_follow, help="such as 'id long, a string'"
        )
        sub.add_argument(
            "--merge-small-files", action="store_true", help="at the cost of a shuffle"
        )
        return sub

    def on_store(run: Callable) -> argparse.ArgumentParser:
        sub = command(run)
        sub.add_argument(
            "--store", required=True, help="an absolute folder, or just s3://"
        )
        return sub

    configured(run_feeds)
    sub = configured(run_datasets)
    sub.add_argument("--stop-on-failure", action="store_true")
    sub.add_argument(
        "--only", nargs="+", metavar="NAME", help="load just these datasets"
    )

    sub = from_landing(run_load)
    sub.add_argument("--run-date", "--data_atualizacao", required=True, **day)
    sub.add_argument("--on-empty", choices=("keep", "error"), default="error")

    for run in (run_backfill, run_refresh):
        sub = from_landing(run)
        sub.add_argument("--first-day", required=True, **day)
        sub.add_argument("--last-day", required=True, **day)
        sub.add_argument(
            "--progress", required=run is run_refresh, help="a folder for its record"
        )

    sub = from_landing(run_follow)
    sub.add_argument("--checkpoint", required=True)
    sub.add_argument("--every", help="keep running at an interval such as '1 minute'")
    sub.add_argument(
        "--max-bytes-per-batch", type=int, help="work off a backlog in steps"
    )

    command(run_compact).add_argument("table")

    sub = on_store(run_upload)
    sub.add_argument("path")
    sub.add_argument("to", **an_object, help="end it with a slash to upload a folder")

    sub = on_store(run_copy)
    sub.add_argument("source", **an_object)
    sub.add_argument("to", **an_object)

    sub = on_store(run_copies)
    sub.add_argument("requests")
    sub.add_argument(
        "--in-order", action="store_true", help="let copies feed each other"
    )

    sub = on_store(run_sync)
    sub.add_argument("source")
    sub.add_argument("target")

    sub = command(run_plan)
    sub.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="one of %(choices)s"
    )
    sub.add_argument("data_dir")
    sub.add_argument(
        "options", nargs="*", type=_option, help="such as run_date=8/1/2022"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the start of its result and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("daylake").getOrCreate()
    with temporary_scratch(spark):
        try:
            result = args.run(spark, args)
        except (ValueError, FileNotFoundError) as error:
            print(f"daylake: error: {error}", file=sys.stderr)
            return 1 if isinstance(error, daily_loads.EmptyDayError) else 2
        if result is None:
            return 0
        if args.report:
            result = materialize_at(result, args.report)
        result.show(truncate=80)
        return int(args.run is not run_plan and _has_failures(result))


def _has_failures(result: DataFrame) -> bool:
    signs = {
        "error": F.isnotnull("error"),
        "outcome": F.col("outcome").isin(*FAILURE_OUTCOMES),
        "n_malformed": F.col("n_malformed") > 0,
    }
    return any(
        not result.filter(signs[name]).isEmpty()
        for name in signs
        if name in result.columns
    )


def _single_row_df(
    spark: SparkSession, names: Sequence[str], values: Sequence[str]
) -> DataFrame:
    return create_small_df(
        spark, [values], ", ".join(f"{name} string" for name in names)
    )


def _day(text: str) -> date:
    try:
        return dates.as_run_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _object_name(text: str) -> tuple[str, str]:
    bucket, _, key = text.partition("/")
    if not bucket or not key:
        raise argparse.ArgumentTypeError(f"{text!r} is not written BUCKET/KEY")
    return bucket, key


def _option(text: str) -> tuple[str, str | int]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not written NAME=VALUE")
    return name, int(value) if value.isdecimal() else value
