"""Parse the dataset manifest, a small JSON file of ``name: [job id, schedule, kind]`` entries."""

import json
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from daylake.sources import folders
from daylake.sources.config import substitute_environment

# Dataset kind for the document store. Requires an exact match.
DOCUMENT_KIND = "Mongo"

NUMBER_SIGN = "~"


class ManifestError(ValueError):
    """Raised when the manifest is missing, is not a JSON object or lacks a requested dataset."""


@dataclass(frozen=True)
class Dataset:
    """A manifest entry. ``schedule`` is for the external scheduler and is not used here."""

    name: str
    job_id: str | None
    schedule: str | None
    kind: str | None
    is_valid: bool = True
    n_namesakes: int = 0
    """The number of preceding valid datasets with the same ``table_name``."""

    @property
    def table_name(self) -> str | None:
        """The trusted table name, also used as the dataset's job name in the step logs."""
        return None if self.job_id is None else f"{self.job_id}_{self.name}_trusted"

    @property
    def stored_name(self) -> str | None:
        """The warehouse table name, with a numeric suffix to resolve ``table_name`` collisions."""
        if self.n_namesakes:
            return f"{self.table_name}{NUMBER_SIGN}{self.n_namesakes + 1}"
        return self.table_name


def read_manifest(
    spark: SparkSession, path: str, env: str, names: Collection[str] | None = None
) -> list[Dataset]:
    """Return the datasets in an environment's manifest, or only ``names``, sorted by name."""
    path = substitute_environment(path, env)
    if not folders.exists(spark, path):
        raise ManifestError(f"there is no manifest at {path}")
    datasets = parse_manifest(folders.read_text(spark, path))
    if unknown_names := set(names or ()) - {dataset.name for dataset in datasets}:
        raise ManifestError(f"{path} has no dataset {', '.join(sorted(unknown_names))}")
    return [dataset for dataset in datasets if names is None or dataset.name in names]


def parse_manifest(text: str) -> list[Dataset]:
    """Parse a manifest, keeping the last entry for duplicate names and reading numbers as strings.

    An entry is valid if it is an array of three or more values and has a job id. Invalid entries
    are also returned, so they can be reported without blocking the other datasets.
    """
    try:
        entries = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
    except ValueError as error:
        raise ManifestError(f"the manifest is not JSON: {error}") from error
    if not isinstance(entries, dict):
        raise ManifestError("the manifest is not a JSON object")
    datasets, table_name_counts = [], Counter()
    for dataset in (_parse_dataset(name, entries[name]) for name in sorted(entries)):
        datasets.append(
            replace(dataset, n_namesakes=table_name_counts[dataset.table_name])
        )
        table_name_counts[dataset.table_name] += dataset.is_valid
    return datasets


def _parse_dataset(name: str, entry: object) -> Dataset:
    values = [_as_text(value) for value in entry] if isinstance(entry, list) else []
    job_id, schedule, kind = [*values, None, None, None][:3]
    return Dataset(
        name, job_id, schedule, kind, is_valid=len(values) >= 3 and job_id is not None
    )


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not a JSON value")
