"""The raw-to-trusted step: apply a job's rules, publish valid rows and quarantine rejected rows."""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.jobs.manifest_loads import lookup_table_name
from daylake.operators.rows import with_load_date
from daylake.operators.rules import (
    FAILED_RULES,
    IS_TRUSTED,
    N_SOURCE_ROWS,
    RULE_PRESETS,
    Rules,
)
from daylake.runtime import summarize_error, run_concurrently, create_small_df
from daylake.sources import tables
from daylake.sources.datasets import SharedSource, Sources
from daylake.sources.drifted import scans_by_schema
from daylake.sources.manifest import Dataset, read_manifest
from daylake.sources.warehouse import TABLE, Warehouse

AUDIT_SCHEMA = (
    "name string, table_name string, outcome string, "
    "n_source long, n_rejected long, n_superseded long, n_rows long, error string"
)

_REJECTS_SUFFIX = "_rejects"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleBook:
    """Resolves each dataset's rules: those for its kind, extended by those for its job.

    ``by_job`` is plain JSON data that maps a job id to any fields of :class:`Rules` and an optional
    ``base`` preset (``events`` or ``documents``) to extend instead of the kind's rules.
    """

    by_job: Mapping[str, Mapping] = field(default_factory=dict)
    by_kind: Mapping[str, Rules] = field(default_factory=dict)
    default: Rules = field(default_factory=Rules)

    @classmethod
    def from_table(cls, rules: DataFrame) -> "RuleBook":
        """Load rules from a small table of ``job_id``, ``rule_name`` and ``sql_condition``."""
        required = defaultdict(dict)
        for rule in rules.orderBy("rule_name").collect():
            required[rule.job_id][rule.rule_name] = rule.sql_condition
        return cls(
            {job_id: {"require": conditions} for job_id, conditions in required.items()}
        )

    def of(self, dataset: Dataset) -> Rules:
        """Return the rules for a dataset."""
        job_rules = dict(self.by_job.get(dataset.job_id, {}))
        if "base" in job_rules:
            return RULE_PRESETS[job_rules.pop("base")].extended(**job_rules)
        return self.by_kind.get(dataset.kind, self.default).extended(**job_rules)


def promote_day(
    spark: SparkSession,
    raw_path: str,
    trusted_path: str,
    rejects_path: str,
    run_date: date | str,
    rules: Rules,
) -> None:
    """Promote the raw partition loaded for a run date to the same partition of the trusted table.

    No other partition is read or changed. Does nothing if the raw partition does not exist.
    """
    day = dates.get_load_date(run_date)
    partition_path = tables.list_date_partitions(spark, raw_path).get(day)
    for raw in scans_by_schema(
        spark, raw_path, [partition_path] if partition_path else []
    ):
        trusted, rejected = rules.apply(raw)
        tables.rebuild_days(tables.rebalance(rejected), rejects_path, [day])
        tables.rebuild_days(trusted, trusted_path, [day])


def promote_datasets(
    spark: SparkSession,
    env: str,
    run_date: date | str,
    manifest_path: str,
    sources: Sources,
    rule_book: RuleBook,
    warehouse: Warehouse,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Apply each manifest job's rules to its dataset for the run date, optionally only ``names``.

    Valid rows overwrite that partition of the dataset's table, and rejected rows that of its
    :func:`rejects_of` table. The result counts every source row as rejected, superseded (by
    another version of its record, or by a deletion) or trusted (``n_rows``).

    Datasets with the same source share a single pass even if their conditions differ. A dataset
    with a rule that cannot be evaluated fails and publishes nothing, without stopping the others.
    """
    day = dates.as_run_date(run_date)
    manifest = read_manifest(spark, manifest_path, env, names)

    def read(datasets: Sequence[Dataset]) -> DataFrame:
        source = sources.of(datasets[0].kind)
        first = datasets[0]
        if isinstance(source, SharedSource):
            df = source.read_many([dataset.name for dataset in datasets])
            return df.withColumn(TABLE, lookup_table_name(source.key, datasets))
        return source.read(spark, first.name).withColumn(
            TABLE, F.lit(first.stored_name)
        )

    def promote(datasets: Sequence[Dataset]) -> list[tuple]:
        try:
            return _promote(read(datasets), datasets, rule_book, warehouse, day)
        except Exception as error:
            if len(datasets) == 1:
                return [_build_failed_audit_row(datasets[0], error)]
            log.exception(
                "a shared pass failed; its datasets are now promoted one by one"
            )
            return [row for dataset in datasets for row in promote([dataset])]

    audit_rows = [
        _build_unloaded_audit_row(dataset, "bad_entry")
        for dataset in manifest
        if not dataset.is_valid
    ]
    groups = defaultdict(list)
    for dataset in filter(lambda entry: entry.is_valid, manifest):
        source, rules = sources.of(dataset.kind), rule_book.of(dataset)
        if not isinstance(source, SharedSource):
            groups[dataset.name].append(dataset)
            continue
        try:
            # Building the query plan is enough to validate the rules against the source schema.
            rules.judge(source.table)
            groups[id(source), repr(replace(rules, require={}))].append(dataset)
        except Exception as error:
            audit_rows.append(_build_failed_audit_row(dataset, error))
    audit_rows += [
        row
        for group in run_concurrently(spark, promote, groups.values())
        for row in group
    ]
    return with_load_date(create_small_df(spark, sorted(audit_rows), AUDIT_SCHEMA), day)


def rejects_of(table_name: str) -> str:
    """Return the name of the table that holds a trusted table's rejected rows."""
    return table_name + _REJECTS_SUFFIX


def _promote(
    raw: DataFrame,
    datasets: Sequence[Dataset],
    rule_book: RuleBook,
    warehouse: Warehouse,
    day: date,
) -> list[tuple]:
    """Validate, route and count the rows of datasets whose rules differ only in conditions."""
    table = F.col(TABLE)
    is_rejected = F.isnotnull(FAILED_RULES)
    by_table = {dataset.stored_name: dataset for dataset in datasets}
    failed_rules = (
        F.when(table == name, rule_book.of(dataset).broken())
        for name, dataset in by_table.items()
    )
    validated = rule_book.of(datasets[0]).judge(raw, [TABLE], F.coalesce(*failed_rules))
    targets = [*by_table, *map(rejects_of, by_table)]
    # Rebalance before counting: a stage upstream of a shuffle may rerun and double-count its rows.
    validated = tables.rebalance_if_many_partitions(validated, len(targets), TABLE)

    def sum_by_table(count: Column) -> Column:
        return F.array(
            *(F.zeroifnull(F.sum(F.when(table == name, count))) for name in by_table)
        )

    observation = Observation()
    n_source = F.col(N_SOURCE_ROWS)
    metrics = {
        "source": n_source,
        "rejected": F.when(is_rejected, n_source),
        "superseded": F.when(~is_rejected, n_source - F.col(IS_TRUSTED).cast("int")),
    }
    destination = F.when(
        is_rejected, F.concat(table, F.lit(_REJECTS_SUFFIX))
    ).otherwise(table)
    routed = (
        validated.observe(
            observation,
            *(sum_by_table(count).alias(metric) for metric, count in metrics.items())
        )
        .filter(is_rejected | F.col(IS_TRUSTED))
        .withColumn(TABLE, destination)
        .drop(N_SOURCE_ROWS, IS_TRUSTED)
    )
    row_counts = warehouse.replace_day(routed, day, targets)
    return [
        _build_audit_row(dataset, *counts, row_counts.get(dataset.stored_name, 0))
        for dataset, *counts in zip(
            datasets, *(observation.get[metric] for metric in metrics)
        )
    ]


def _build_audit_row(dataset: Dataset, n_source: int, *counts: int) -> tuple:
    outcome = "loaded" if n_source else "no_source"
    return (dataset.name, dataset.table_name, outcome, n_source, *counts, None)


def _build_failed_audit_row(dataset: Dataset, error: Exception) -> tuple:
    log.error(
        "could not apply the rules of %s: %s", dataset.job_id, summarize_error(error)
    )
    return _build_unloaded_audit_row(dataset, "failed", summarize_error(error))


def _build_unloaded_audit_row(
    dataset: Dataset, outcome: str, error: str | None = None
) -> tuple:
    table_name = dataset.table_name if dataset.is_valid else None
    return (dataset.name, table_name, outcome, 0, 0, 0, 0, error)
