"""Data sources for the datasets listed in a manifest."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.runtime import new_scratch_path
from daylake.sources import tables
from daylake.sources.manifest import Dataset


@dataclass(frozen=True)
class SeparateSource:
    """A source with one location per dataset, in any format the Spark session can read.

    ``{name}`` in an option value is replaced with the dataset name. For example::

        SeparateSource("parquet", {"path": "/lake/raw/{name}"})
        SeparateSource("mongodb", {"database": "shop", "collection": "{name}"})
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named dataset."""
        options = {
            key: value.replace("{name}", name) for key, value in self.options.items()
        }
        return spark.read.format(self.format).options(**options).load()


@dataclass(frozen=True)
class SharedSource:
    """A source with multiple datasets in one table, identified by the ``key`` column."""

    table: DataFrame
    key: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named dataset."""
        return self.read_many([name])

    def read_many(self, names: Sequence[str]) -> DataFrame:
        """Read multiple datasets in a single scan."""
        return self.table.filter(F.col(self.key).isin(list(names)))

    def split(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Stage one partition per dataset in a single scan, so each can be read independently."""
        spark = self.table.sparkSession
        schema = self.table.schema
        path = new_scratch_path(spark, "datasets")
        dataset_index = F.array_position(F.lit(list(names)), F.col(self.key))
        indexed_df = self.read_many(names).withColumn("_n", dataset_index)
        tables.write_partitioned(indexed_df, path, "_n", n_partitions=len(names))
        return {
            name: tables.read_table(spark, f"{path}/_n={i}", schema)
            for i, name in enumerate(names, start=1)
        }


Source = SeparateSource | SharedSource


@dataclass(frozen=True)
class Sources:
    """A mapping from dataset kind to source. Kinds without an exact match use the default."""

    default: Source
    by_kind: Mapping[str, Source] = field(default_factory=dict)

    def of(self, kind: str | None) -> Source:
        """Return the source for a dataset kind."""
        return self.by_kind.get(kind, self.default)

    def group(self, datasets: Sequence[Dataset]) -> list[list[Dataset]]:
        """Group datasets by source."""
        groups = defaultdict(list)
        for dataset in datasets:
            groups[id(self.of(dataset.kind))].append(dataset)
        return list(groups.values())
