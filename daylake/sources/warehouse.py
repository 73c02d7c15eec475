"""Multi-table sinks that route each row by its ``table_name`` column."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daylake.operators.rows import with_load_date
from daylake.runtime import Schema, as_struct, materialize, run_concurrently
from daylake.schemas import LOAD_DATE
from daylake.sources import folders, tables
from daylake.sources.small_partitions import overwrite_small_partitions
from daylake.workers.partitions import folder_name

TABLE = "table_name"

_PARTITION_SCHEMA = f"{TABLE} string, {LOAD_DATE} date"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/table_name=<name>``, each partitioned by load date.

    Each is a standalone Parquet table with its own schema. Hive-style directory names allow a
    single source scan to populate all target tables, instead of one scan per table.
    """

    root: str

    def path(self, name: str) -> str:
        """Return a table's directory, escaping the name to prevent path traversal."""
        return f"{self.root}/{folder_name(TABLE, name)}"

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite the load date partitions present in ``df`` for each ``table_name``."""
        self.rebuild_days(df, names=(), days=())

    def overwrite_small_days(self, df: DataFrame) -> None:
        """Like :meth:`overwrite_days`, for many small partitions that each fit in task memory."""
        tables.recover_rewrites(df.sparkSession, self.root, in_subfolders=True)
        overwrite_small_partitions(df, self.root, (TABLE, LOAD_DATE))

    def rebuild_days(
        self, df: DataFrame, names: Iterable[str], days: Sequence[date]
    ) -> None:
        """Like :meth:`overwrite_days`, but always clear old rows for the given tables and days."""
        partition_dirs = [
            f"{self.path(name)}/{LOAD_DATE}={day}" for name in names for day in days
        ]
        tables.recover_rewrites(df.sparkSession, self.root, in_subfolders=True)
        tables.rebuild_partitions(df, self.root, partition_dirs, (TABLE, LOAD_DATE))

    def read_all(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read ``table_name``, the load date and the ``schema`` columns from all tables."""
        read_schema = as_struct(_PARTITION_SCHEMA)
        for field in as_struct(schema) if schema else ():
            read_schema.add(field)
        return tables.read_table(spark, self.root, read_schema)

    def replace_day(
        self, df: DataFrame, day: date, tables_to_rebuild: Iterable[str] = ()
    ) -> dict[str, int]:
        """Overwrite load date ``day`` with ``df`` and read back its row count per written table.

        For ``tables_to_rebuild``, the day's old rows are removed even if there are no new rows.
        """
        observation = Observation()
        dated_df = with_load_date(df, day)
        observed_df = dated_df.observe(observation, F.collect_set(TABLE).alias("names"))
        self.rebuild_days(observed_df, tables_to_rebuild, [day])
        paths = [
            f"{self.path(name)}/{LOAD_DATE}={day}" for name in observation.get["names"]
        ]
        if not paths:
            return {}
        reader = df.sparkSession.read.schema(_PARTITION_SCHEMA).option(
            "basePath", self.root
        )
        written_df = reader.parquet(*map(folders.escape_glob, paths))
        return dict(written_df.groupBy(TABLE).count().collect())


class TablePaths:
    """A sink that treats table names as paths. Best for a few tables, as each needs a write."""

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite the load date partitions present in ``df`` for each ``table_name``."""
        df = materialize(df.sortWithinPartitions(TABLE), "tables")

        def write_table(path: str) -> None:
            tables.overwrite_partitions(
                df.filter(F.col(TABLE) == path).drop(TABLE), path
            )

        paths = [row[TABLE] for row in df.select(TABLE).distinct().collect()]
        run_concurrently(df.sparkSession, write_table, paths)

    overwrite_small_days = overwrite_days
