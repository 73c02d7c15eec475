"""Persist the progress of long-running jobs so they can resume after a restart."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from daylake.sources import folders


@dataclass(frozen=True)
class ProgressLog:
    """An append-only directory of JSON Lines files, with one entry per completed day or dataset."""

    spark: SparkSession
    path: str

    def entries(self) -> list[dict]:
        """Return all log entries, oldest first."""
        texts = (
            folders.read_text(self.spark, f"{self.path}/{name}")
            for name in self._files()
        )
        return [json.loads(line) for text in texts for line in text.splitlines()]

    def append(self, entries: list[dict]) -> None:
        """Atomically append entries to the log."""
        text = "".join(json.dumps(entry) + "\n" for entry in entries)
        folders.create_text_file(
            self.spark, f"{self.path}/{len(self._files()):08d}.json", text
        )

    def _files(self) -> list[str]:
        names = folders.list_child_names(self.spark, self.path)
        return [name for name in names if name.endswith(".json")]


def next_pass_number(entries: list[dict]) -> int:
    """Return the highest logged pass number plus one, or 1 if there are no entries."""
    return 1 + max((entry["pass_no"] for entry in entries), default=0)
