"""The landing zone for extracted files, organized by the date they were requested for."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.functions.text import ColumnOrName, column, fill_template
from daylake.runtime import batched_listing, evaluate
from daylake.schemas import LOAD_DATE, SOURCE_FILE
from daylake.sources import folders, readers, tables
from daylake.sources.row_actions import for_each_row
from daylake.workers.files import copy, compute_fingerprint, write

_LIST = "list"
_DAY_PLACEHOLDER = "{day}"
_SCHEME_AND_AUTHORITY = "[^:/]+:(?://[^/]*)?"


@dataclass(frozen=True)
class LandingZone:
    """A landing zone defined by a path template, where ``{day}`` is a ``yyyyMMdd`` date.

    The template matches either one directory per day (``/landing/events/{day}``) or a day's files
    (``/landing/events/{day}/*.csv``, ``/landing/events_{day}.csv``).
    """

    spark: SparkSession
    template: str

    def __post_init__(self):
        if _DAY_PLACEHOLDER not in self.template:
            raise ValueError(
                f"the path template {self.template!r} lacks {_DAY_PLACEHOLDER}"
            )

    def path(self, day: date) -> str:
        """Return the path or glob pattern for a day's files."""
        return self.template.replace(_DAY_PLACEHOLDER, day.isoformat().replace("-", ""))

    @property
    def all_days(self) -> str:
        """A glob pattern matching the files for all days."""
        return self.template.replace(_DAY_PLACEHOLDER, "[0-9]" * 8)

    def file_counts(self, days: Iterable[date]) -> dict[date, int]:
        """Count the files for each given day, omitting days with no files."""
        counts = {day: folders.count_files(self.spark, self.path(day)) for day in days}
        return {day: count for day, count in counts.items() if count}

    def day_of(self, file_path: ColumnOrName = "_metadata.file_path") -> Column:
        """Extract the load date from a file path at the position of ``{day}`` in the template."""
        path_prefix = re.sub(
            f"^{_SCHEME_AND_AUTHORITY}",
            "",
            self._absolute.partition(_DAY_PLACEHOLDER)[0],
        )
        depth = path_prefix.count("/")
        name_prefix = path_prefix.rpartition("/")[2]
        prefix_regex = "[^/]*?".join(
            map(re.escape, re.split(r"[^\w.=-]+", name_prefix))
        )
        pattern = f"^(?>{_SCHEME_AND_AUTHORITY})(?:[^/]*+/){{{depth}}}{prefix_regex}([0-9]{{8}})"
        return dates.parse_compact_date(F.regexp_extract(file_path, pattern, 1))

    def whole_files(self, days: Iterable[date]) -> DataFrame:
        """Read the load date, ``source_file`` and ``body`` of each non-empty file for ``days``."""
        return self._dated(
            readers.scan_whole_files(self.spark, [self.path(day) for day in days])
        )

    def json_bodies(self, days: Iterable[date]) -> DataFrame:
        """Like :meth:`whole_files` for JSON files of any size; see ``readers.scan_json_bodies``."""
        return self._dated(
            readers.scan_json_bodies(self.spark, [self.path(day) for day in days])
        )

    def fingerprints(self, days: Iterable[date]) -> dict[date, int]:
        """Hash each non-empty day's file metadata to detect added, modified or removed files."""
        paths = [self.path(day) for day in self.file_counts(days)]
        with batched_listing(self.spark):
            files_df = self.spark.read.load(paths, "binaryFile")
        fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return dict(files_df.groupBy(self.day_of()).agg(fingerprint).collect())

    def land(
        self, files_df: DataFrame, day: ColumnOrName, name: Column, body: ColumnOrName
    ) -> None:
        """Write each row's body unchanged to the file ``name`` in that day's directory."""
        day_dir = fill_template(
            F.lit(self._absolute), day=dates.format_compact_date(day)
        )
        evaluate(
            write_files(files_df, F.concat(day_dir, F.lit("/"), name), body, keep=[])
        )

    def _dated(self, files_df: DataFrame) -> DataFrame:
        metadata_cols = self.day_of("path").alias(LOAD_DATE), file_name("path").alias(
            SOURCE_FILE
        )
        return files_df.select(*metadata_cols, "*").drop("path")

    @property
    def _absolute(self) -> str:
        return folders.qualify_path(self.spark, self.template)


def quarantine_files(files_df: DataFrame, quarantine_dir: str) -> None:
    """Copy bad files unchanged to ``<quarantine_dir>/<yyyyMMdd>/<source_file>``.

    Each file is copied from its ``origin`` path if set, and otherwise written from its ``body``.
    It is also recorded in the quarantine directory's file list.
    """

    def quarantine_file(
        target_path: str, source_path: str, content: bytes
    ) -> tuple[int]:
        if source_path:
            copy(source_path, target_path)
        else:
            write(target_path, [content])
        return compute_fingerprint(target_path)[:1]

    root = F.lit(folders.qualify_path(files_df.sparkSession, quarantine_dir))
    input_cols = [
        F.concat_ws("/", root, dates.format_compact_date(LOAD_DATE), SOURCE_FILE),
        F.coalesce("origin", F.lit("")) if "origin" in files_df.columns else F.lit(""),
        F.col("body").cast("binary"),
    ]
    passthrough_cols = [LOAD_DATE, SOURCE_FILE]
    quarantined_df = for_each_row(
        tables.rebalance(files_df),
        quarantine_file,
        input_cols,
        "n_bytes long",
        passthrough_cols,
    )
    quarantined_df.write.mode("append").parquet(f"{quarantine_dir}/{_LIST}")


def list_quarantined_files(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Return the load date, ``source_file`` and ``n_bytes`` of every quarantined file."""
    schema = f"{LOAD_DATE} date, {SOURCE_FILE} string, n_bytes long"
    return tables.read_table(spark, f"{quarantine_dir}/{_LIST}", schema).distinct()


def file_name(file_path: ColumnOrName = "_metadata.file_path") -> Column:
    """Extract and decode the file name, since Spark reports percent-encoded paths."""
    return decode_path(F.substring_index(file_path, "/", -1))


def decode_path(file_path: ColumnOrName = "_metadata.file_path") -> Column:
    """Decode a percent-encoded path reported by Spark."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def normalize_path(path: ColumnOrName) -> Column:
    """Strip the scheme and collapse repeated slashes so that equivalent paths compare equal."""
    return F.regexp_replace(path, "^[^:/]+:/+|//+", "/")


def write_files(
    files_df: DataFrame, file_path: Column, body: ColumnOrName, keep: list[str]
) -> DataFrame:
    """Lazily write each non-null body to its path; return the ``keep`` columns and ``n_bytes``."""

    def write_file(target_path: str, content: bytes) -> tuple[int]:
        write(target_path, [content])
        return (len(content),)

    input_cols = [file_path, column(body).cast("binary")]
    return for_each_row(files_df, write_file, input_cols, "n_bytes long", keep)
