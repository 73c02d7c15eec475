"""The two end-to-end daily jobs: validate arguments, extract, land, read, add metadata, overwrite.

Both take a DataFrame of runs (see :func:`daylake.operators.extracts.plan_extracts`) and leave the
object store and the tables in the same state as sequential execution would. All runs are batched
into a few Spark jobs, plus one write per distinct schema.
"""

from collections import defaultdict
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import csv_text, dates, json_schema
from daylake.jobs.extractor import land_new_targets
from daylake.operators.extracts import fetch_urls, plan_extracts, require_text
from daylake.operators.json_files import profile_files, explode_records
from daylake.operators.keyed import latest_per_key, lookup
from daylake.operators.rows import with_error
from daylake.runtime import (
    Schema,
    materialize,
    new_scratch_path,
    packed_scans,
    run_concurrently,
    create_small_df,
)
from daylake.schemas import LAT_SCHEMA, LOAD_DATE, OBJECT_COLUMNS, SOURCE_FILE
from daylake.sources import folders, readers
from daylake.sources.api import Api, HttpApi
from daylake.sources.config import read_config
from daylake.sources.landing import normalize_path, decode_path, file_name, write_files
from daylake.sources.object_store import ObjectStore
from daylake.sources.warehouse import TABLE, TablePaths, Warehouse

RUN_ORDER = ("submitted_at", "extract_id")
RUN_SCHEMA = (
    "extract_id long, submitted_at timestamp_ntz, feed string, feed_format string, env string, "
    "run_date string, path_template string, table_template string, url_template string"
)

# Extracts up to this size are parsed and written by a single task. Larger ones are split.
SMALL_EXTRACT_BYTES = 1024 * 1024

_PARTITION_COLUMNS = (TABLE, LOAD_DATE)


def extract_and_load(
    spark: SparkSession,
    env: str,
    run_date: date | str | None,
    config_path: str,
    api: Api | None = None,
) -> DataFrame:
    """Run every feed in a config file for an environment and a run date (yesterday by default).

    The file is JSON: ``store`` is the root of the object store, and ``feeds`` maps names to a
    ``format`` (``json`` or ``csv``), the templates ``path``, ``table`` and ``url``, and optionally
    a ``schema``. Tables are written to their own paths, or under ``warehouse`` if it is set.
    ``api`` optionally sets ``concurrency`` and ``timeout_s`` for the API requests.
    """
    config = read_config(spark, config_path, env)
    api = api or HttpApi(**config.get("api", {}))
    store = ObjectStore.at(spark, config["store"])
    sink = Warehouse(config["warehouse"]) if "warehouse" in config else TablePaths()
    run_date_str = (
        None if run_date is None else f"{dates.as_run_date(run_date):%d/%m/%Y}"
    )
    now = datetime.now(UTC).replace(tzinfo=None)
    run_groups = defaultdict(list)
    for extract_id, (name, feed) in enumerate(config["feeds"].items(), start=1):
        fmt, templates = feed["format"], (feed["path"], feed["table"], feed["url"])
        schema = feed.get("schema", LAT_SCHEMA if fmt == "csv" else None)
        run_groups[fmt, schema].append(
            (extract_id, now, name, fmt, env, run_date_str, *templates)
        )
    if not run_groups or any(fmt not in ("json", "csv") for fmt, _ in run_groups):
        raise ValueError(f"{config_path} must name feeds of the formats json or csv")

    reports = []
    for (fmt, schema), run_rows in run_groups.items():
        runs = create_small_df(spark, run_rows, RUN_SCHEMA)
        if fmt == "json":
            reports.append(run_json_feeds(runs, api, store, sink, schema))
        else:
            landed = store.existing(_materialize_runs(runs))
            reports.append(
                run_csv_feeds(runs, api, store, sink, landed, schema).drop("sha256")
            )
    return reduce(DataFrame.union, reports)


def run_json_feeds(
    runs: DataFrame,
    api: Api,
    store: ObjectStore,
    sink: Warehouse | TablePaths,
    schema: Schema | None = None,
) -> DataFrame:
    """Run the JSON job. Each run's ``outcome`` is invalid, failed, malformed, empty or loaded.

    Each response body is landed unchanged, overwriting any older one. A run loads exactly the bytes
    it landed, so a failed extraction can never pick up a stale file, and only a loaded run changes
    a partition. Without a ``schema``, each partition's schema is inferred from its own records.
    """
    spark = runs.sparkSession
    run_file = F.col("extract_id").cast("string")
    # Stage each body in its own file first, because a later run may land on the same path.
    staging_dir = folders.create(spark, new_scratch_path(spark, "fetched"))
    fetched = require_text(fetch_urls(_materialize_runs(runs), api))
    fetched = fetched.withColumn("path", F.concat(F.lit(f"{staging_dir}/"), run_file))
    metadata_columns = [name for name in fetched.columns if name != "content"]
    fetched = materialize(
        write_files(fetched, F.col("path"), "content", metadata_columns), "runs"
    )

    to_land = latest_per_key(
        fetched.filter(F.col("error").isNull()), OBJECT_COLUMNS, RUN_ORDER
    )
    uploads = store.upload(to_land.select(*OBJECT_COLUMNS, "path"))
    upload_errors = uploads.select(
        *OBJECT_COLUMNS, F.col("error").alias("store_error")
    ).dropna()
    checked = with_error(
        lookup(fetched, upload_errors, OBJECT_COLUMNS), F.col("store_error")
    )

    bodies = readers.scan_json_bodies(spark, folders.escape_glob(staging_dir))
    bodies = bodies.withColumn("extract_id", file_name("path").cast("long"))
    with packed_scans(spark):
        bodies = materialize(bodies.drop("path", "origin"), "bodies")
    profiles = profile_files(bodies, ["extract_id"], "extract_id", infer=not schema)
    results = checked.join(profiles, "extract_id", "left").withColumn(
        "outcome",
        F.when(F.col(TABLE).isNull(), "invalid")
        .when(F.col("error").isNotNull(), "failed")
        .when(F.array_size("malformed") > 0, "malformed")
        .when(F.col("n_rows") > 0, "loaded")
        .otherwise("empty"),
    )
    results = materialize(results, "runs")
    latest_runs = latest_per_key(
        results.filter(F.col("outcome") == "loaded"), _PARTITION_COLUMNS, RUN_ORDER
    )
    _load_json(bodies, materialize(latest_runs, "winners"), sink, schema)
    return _build_report(results)


def run_csv_feeds(
    runs: DataFrame,
    api: Api,
    store: ObjectStore,
    sink: Warehouse | TablePaths,
    landed: DataFrame,
    schema: Schema = LAT_SCHEMA,
) -> DataFrame:
    """Run the CSV job. Each run's ``outcome`` is invalid, exists, failed or loaded.

    A run skips both fetch and load if its target is in the ``landed`` inventory or was landed by an
    earlier run. Every other run lands its cleaned body, with the digest ``sha256``, and that file's
    records, if there are any, overwrite the run's partition. To load a file that is
    already landed, use :func:`daylake.jobs.daily_loads.ingest_csv_daily`.
    """
    extracted = land_new_targets(_materialize_runs(runs), api, store, landed, RUN_ORDER)
    outcome = F.col("outcome")
    load_outcome = F.when(F.col(TABLE).isNull(), "invalid").when(
        outcome == "landed", "loaded"
    )
    results = materialize(
        extracted.withColumn("outcome", load_outcome.otherwise(outcome)), "runs"
    )
    loaded = results.filter(outcome == "loaded").select(
        *OBJECT_COLUMNS, *_PARTITION_COLUMNS, *RUN_ORDER, "n_bytes"
    )
    # If several runs target the same partition, keep the latest one that has records.
    loaded = lookup(
        loaded, loaded.groupBy(*_PARTITION_COLUMNS).count(), _PARTITION_COLUMNS
    )
    loaded = materialize(loaded, "loaded")
    is_small = F.col("n_bytes") <= SMALL_EXTRACT_BYTES
    strategies = [(is_small, _read_csv, sink.overwrite_small_days)]
    if not loaded.filter(~is_small).isEmpty():
        strategies.append((~is_small, _scan_csv, sink.overwrite_days))
    conflicts = loaded.filter("count > 1")
    record_dfs = (
        read(conflicts.filter(size_filter), store, schema)
        for size_filter, read, _ in strategies
    )
    non_empty_runs = reduce(DataFrame.union, record_dfs).select("_run.*").distinct()
    latest_runs = latest_per_key(
        non_empty_runs, _PARTITION_COLUMNS, RUN_ORDER
    ).unionByName(loaded.filter("count = 1"))
    latest_runs = materialize(latest_runs, "winners")
    partition = {name: F.col("_run")[name] for name in _PARTITION_COLUMNS}
    for size_filter, read, write in strategies:
        write(
            read(latest_runs.filter(size_filter), store, schema)
            .withColumns(partition)
            .drop("_run")
        )
    return _build_report(results, "sha256")


def _load_json(
    bodies: DataFrame,
    runs: DataFrame,
    sink: Warehouse | TablePaths,
    schema: Schema | None,
) -> None:
    """Overwrite the runs' partitions. Each write reads only the bodies that match its schema."""
    source_file = F.col("object_key").alias(SOURCE_FILE)
    inferred = F.col("inferred")
    is_small = (F.col("n_bytes") <= SMALL_EXTRACT_BYTES).alias("is_small")
    targets = runs.select(
        "extract_id", *_PARTITION_COLUMNS, source_file, inferred, is_small
    )
    schema_groups = defaultdict(list)
    for file_schema, small in targets.select(inferred, "is_small").distinct().collect():
        schema_groups[schema or json_schema.record_schema(file_schema), small].append(
            file_schema
        )
    files = materialize(
        bodies.join(targets, "extract_id").sortWithinPartitions(inferred), "files"
    )

    def write_group(key: tuple[Schema, bool]) -> None:
        record_schema, small = key
        group_files = files.filter(
            inferred.isin(schema_groups[key]) & (F.col("is_small") == small)
        )
        overwrite = sink.overwrite_small_days if small else sink.overwrite_days
        overwrite(
            explode_records(
                group_files,
                record_schema,
                [SOURCE_FILE, *_PARTITION_COLUMNS],
                known_sound=True,
            )
        )

    run_concurrently(bodies.sparkSession, write_group, schema_groups)


def _read_csv(runs: DataFrame, store: ObjectStore, schema: Schema) -> DataFrame:
    """Read the runs' CSV records, tagged with their ``_run``. Each task reads whole objects."""
    body = F.when(F.isnull("error"), F.col("content")).otherwise(
        F.raise_error(F.col("error"))
    )
    line = F.explode(csv_text.after_header(csv_text.lines(body.cast("string"))))
    lines = store.get(runs).select(*runs.columns, line.alias("_line"))
    parsed = lines.withColumn("_record", csv_text.parse_line("_line", schema))
    return parsed.select("_record.*", F.struct(*runs.columns).alias("_run"))


def _scan_csv(runs: DataFrame, store: ObjectStore, schema: Schema) -> DataFrame:
    """Like :func:`_read_csv`, but for large objects, which Spark lists and splits across tasks."""
    runs, run_metadata = store.readable(runs), F.struct(*runs.columns)
    paths = [
        folders.escape_glob(row.location) for row in runs.select("location").collect()
    ]
    source_file = normalize_path(decode_path()).alias("_file")
    records = readers.scan_csv_lines(runs.sparkSession, paths, schema, source_file)
    runs_by_file = runs.select(
        normalize_path("location").alias("_file"), run_metadata.alias("_run")
    )
    run = F.coalesce("_run", F.raise_error(F.concat(F.lit("no run landed "), "_file")))
    return (
        records.join(runs_by_file, "_file", "left")
        .withColumn("_run", run)
        .drop("_file")
    )


def _materialize_runs(runs: DataFrame) -> DataFrame:
    column_mapping = {
        "path": "object_key",
        "table_path": TABLE,
        "start_date": LOAD_DATE,
    }
    planned = plan_extracts(runs).withColumnsRenamed(column_mapping)
    projected = planned.select(
        *RUN_ORDER, "feed", "url", *OBJECT_COLUMNS, *_PARTITION_COLUMNS, "error"
    )
    return materialize(projected, "planned")


def _build_report(runs: DataFrame, *extra_columns: str) -> DataFrame:
    table_path = F.col(TABLE).alias("table_path")
    return runs.select(
        "extract_id", "feed", "outcome", "error", table_path, LOAD_DATE, *extra_columns
    )
