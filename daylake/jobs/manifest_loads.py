"""Jobs that load each dataset in a manifest into its own trusted table.

Every load overwrites only the run date's partition. A dataset's ``outcome`` is ``loaded``,
``bad_entry``, ``no_source`` (no rows, so nothing is written) or ``failed``, with an ``error``.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import as_run_date
from daylake.operators.rows import with_load_date
from daylake.runtime import summarize_error, run_concurrently, create_small_df
from daylake.sources import tables
from daylake.sources.datasets import SharedSource, Sources
from daylake.sources.manifest import Dataset, read_manifest
from daylake.sources.progress import ProgressLog, next_pass_number
from daylake.sources.warehouse import TABLE, Warehouse

Transforms = Mapping[str, Callable[[DataFrame], DataFrame]]

RESULT_SCHEMA = (
    "name string, table_name string, outcome string, n_rows long, error string"
)

# Above this many separate scans of a shared table, it is cheaper to split it once.
MAX_REPEATED_SCANS = 3

log = logging.getLogger(__name__)


class DatasetLoadResult(NamedTuple):
    """The result of loading one dataset."""

    name: str
    table_name: str | None
    outcome: str
    n_rows: int = 0
    error: str | None = None


def load_datasets(
    spark: SparkSession,
    env: str,
    run_date: date | str,
    manifest_path: str,
    sources: Sources,
    warehouse: Warehouse,
    transforms: Transforms | None = None,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Load all datasets in an environment's manifest, or only ``names``, continuing on failure.

    ``transforms`` maps each job id to the function that turns source rows into trusted rows.
    """
    loader = DatasetLoader(
        spark, as_run_date(run_date), sources, warehouse, transforms or {}
    )
    return loader.report(
        loader.load_all(read_manifest(spark, manifest_path, env, names))
    )


def load_until_failure(
    spark: SparkSession,
    env: str,
    run_date: date | str,
    manifest_path: str,
    sources: Sources,
    warehouse: Warehouse,
    progress_path: str,
    transforms: Transforms | None = None,
) -> DataFrame:
    """Load datasets in name order; stop at the first failure and mark the rest ``cancelled``.

    Rerunning with the same ``progress_path`` and run date resumes after the failed dataset
    and rewrites nothing. Returns the state of every dataset, with the ``pass_no`` that last
    processed it and the number of datasets cancelled by its failure.
    """
    loader = DatasetLoader(
        spark, as_run_date(run_date), sources, warehouse, transforms or {}
    )
    datasets = read_manifest(spark, manifest_path, env)
    progress = ProgressLog(spark, f"{progress_path}/{env}/{loader.run_date}")
    history = progress.entries()
    pass_no = next_pass_number(history)
    attempted = {entry["name"] for entry in history if entry["outcome"] != "cancelled"}
    pending = [dataset for dataset in datasets if dataset.name not in attempted]
    source_dfs = {}
    for group in sources.group(
        list(takewhile(lambda dataset: dataset.is_valid, pending))
    ):
        source_dfs |= loader.split(group)
    while pending:
        dataset = pending.pop(0)
        result = loader.load_one(dataset, source_dfs.get(dataset.name))
        cancelled = [] if result.outcome == "loaded" else pending
        entries = [
            {**result._asdict(), "pass_no": pass_no, "n_cancelled": len(cancelled)}
        ]
        for dataset in cancelled:
            skipped = DatasetLoadResult(dataset.name, dataset.table_name, "cancelled")
            entries.append({**skipped._asdict(), "pass_no": pass_no, "n_cancelled": 0})
        progress.append(entries)
        history += entries
        if cancelled:
            break
    latest = {entry["name"]: entry for entry in history}.values()
    rows = [
        [entry[key] for key in (*DatasetLoadResult._fields, "pass_no", "n_cancelled")]
        for entry in latest
    ]
    return create_small_df(
        spark, rows, f"{RESULT_SCHEMA}, pass_no int, n_cancelled int"
    )


def lookup_table_name(key: str, datasets: Sequence[Dataset]) -> Column:
    """Map the dataset name in column ``key`` to its trusted table name."""
    names = F.lit([dataset.name for dataset in datasets])
    table_names = F.lit([dataset.stored_name for dataset in datasets])
    return F.map_from_arrays(names, table_names)[F.col(key)]


@dataclass(frozen=True)
class DatasetLoader:
    """Loads datasets for one run date."""

    spark: SparkSession
    run_date: date
    sources: Sources
    warehouse: Warehouse
    transforms: Transforms = field(default_factory=dict)

    def load_all(self, datasets: Sequence[Dataset]) -> list[DatasetLoadResult]:
        """Load datasets concurrently, scanning each shared source as few times as possible."""
        valid = [dataset for dataset in datasets if dataset.is_valid]
        loaded = run_concurrently(
            self.spark, self._load_group, self.sources.group(valid)
        )
        invalid = [
            self.load_one(dataset) for dataset in datasets if not dataset.is_valid
        ]
        return sorted([*invalid, *(result for group in loaded for result in group)])

    def load_one(
        self, dataset: Dataset, df: DataFrame | None = None
    ) -> DatasetLoadResult:
        """Load a dataset from its source, or from ``df``. Failures are returned, not raised."""
        if not dataset.is_valid:
            return DatasetLoadResult(dataset.name, None, "bad_entry")
        path = self.warehouse.path(dataset.stored_name)
        metrics = Observation()
        try:
            if df is None:
                df = self.sources.of(dataset.kind).read(self.spark, dataset.name)
            if dataset.job_id in self.transforms:
                df = df.transform(self.transforms[dataset.job_id])
            output_df = with_load_date(df, self.run_date)
            tables.overwrite_partitions(
                output_df.observe(metrics, F.count("*").alias("n")), path
            )
            days = [self.run_date] if metrics.get["n"] else []
            return _result_from_count(
                dataset, sum(tables.count_rows_per_day(self.spark, path, days).values())
            )
        except Exception as error:
            log.exception("could not load the dataset %s", dataset.name)
            return DatasetLoadResult(
                dataset.name, dataset.table_name, "failed", error=summarize_error(error)
            )

    def split(self, datasets: Sequence[Dataset]) -> dict[str, DataFrame]:
        """Split a shared source into DataFrames by dataset name, if a single scan is cheaper."""
        if len(datasets) > MAX_REPEATED_SCANS:
            source = self.sources.of(datasets[0].kind)
            try:
                if isinstance(source, SharedSource):
                    return source.split([dataset.name for dataset in datasets])
            except Exception:
                log.exception(
                    "a shared scan failed; its datasets are now read one by one"
                )
        return {}

    def report(self, results: Sequence[DatasetLoadResult]) -> DataFrame:
        """Return the results as a DataFrame, with the run date as the load date."""
        return with_load_date(
            create_small_df(self.spark, results, RESULT_SCHEMA), self.run_date
        )

    def _load_group(self, datasets: Sequence[Dataset]) -> list[DatasetLoadResult]:
        source = self.sources.of(datasets[0].kind)
        results = []
        if isinstance(source, SharedSource) and TABLE not in source.table.columns:
            passthrough = [
                dataset for dataset in datasets if dataset.job_id not in self.transforms
            ]
            try:
                results = self._fan_out(source, passthrough) if passthrough else []
                datasets = [
                    dataset for dataset in datasets if dataset not in passthrough
                ]
            except Exception:
                log.exception(
                    "a shared scan failed; its datasets are now loaded one by one"
                )
        source_dfs = self.split(datasets)
        return results + run_concurrently(
            self.spark,
            lambda dataset: self.load_one(dataset, source_dfs.get(dataset.name)),
            datasets,
        )

    def _fan_out(
        self, source: SharedSource, datasets: Sequence[Dataset]
    ) -> list[DatasetLoadResult]:
        """Write all the datasets' tables from one scan, shuffling only if there are many."""
        df = source.read_many([dataset.name for dataset in datasets])
        routed = df.withColumn(TABLE, lookup_table_name(source.key, datasets))
        routed = tables.rebalance_if_many_partitions(routed, len(datasets), TABLE)
        row_counts = self.warehouse.replace_day(routed, self.run_date)
        return [
            _result_from_count(dataset, row_counts.get(dataset.stored_name, 0))
            for dataset in datasets
        ]


def _result_from_count(dataset: Dataset, n_rows: int) -> DatasetLoadResult:
    return DatasetLoadResult(
        dataset.name, dataset.table_name, "loaded" if n_rows else "no_source", n_rows
    )
