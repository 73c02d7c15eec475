"""Streaming tests covering restarts and a crash between a batch write and its checkpoint commit.

The URLs and the truncated file are synthetic test data.
"""

import os
import re
import time
from datetime import date, datetime
from pathlib import Path

import pytest

from daylake.plans.inputs import TABLES
from daylake.runtime import new_scratch_path, create_small_df
from daylake.streaming import completions, replica, requests, totals
from daylake.streaming.batches import LayeredTable
from tests.support import get_file_mtimes, rows


def at(hour: int) -> datetime:
    return datetime(2022, 1, 7, hour)


def make_poll_row(step_id: int, hour: int, state: str) -> tuple:
    return (100 * step_id + hour, step_id, at(hour), state, at(0), at(1), "details")


def make_submission_row(step_id: int, run_id: int) -> tuple:
    return (step_id, run_id, 1, "job", "cluster", None, None, at(0))


class StreamHarness:
    """Manage the input, output and checkpoint directories for one streaming query."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def deliver(
        self, table_name: str, new_rows: list[tuple], schema: str | None = None
    ):
        schema = schema or TABLES[table_name]
        input_dir = str(self.folder / table_name)
        create_small_df(self.spark, new_rows, schema).write.mode("append").parquet(
            input_dir
        )
        return self.spark.readStream.schema(schema).parquet(input_dir)

    def run_with_crash(self, job, *args) -> None:
        """Run a stream, delete its last checkpoint commit, and restart it to replay that batch.

        The replayed batch is timestamped before all previous batches to simulate a clock rollback.
        """
        last_batch_id = job(*args, self.output, self.checkpoint).lastProgress["batchId"]
        commit_file = Path(self.checkpoint, "commits", str(last_batch_id))
        offsets_file = Path(self.checkpoint, "offsets", str(last_batch_id))
        backdated_timestamp = f'"batchTimestampMs":{1000 - last_batch_id}'
        offsets_file.write_text(
            re.sub(
                r'"batchTimestampMs":\d+', backdated_timestamp, offsets_file.read_text()
            )
        )
        commit_file.unlink()
        for changed_file in (commit_file, offsets_file):
            changed_file.with_name(f".{last_batch_id}.crc").unlink(missing_ok=True)
        replay_progress = job(*args, self.output, self.checkpoint).lastProgress
        assert (
            replay_progress["batchId"] == last_batch_id
            and "addBatch" in replay_progress["durationMs"]
        )
        assert commit_file.exists()


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_layer_write_preserves_other_layers_and_compaction_bounds_layer_count(
    spark, tmp_path
):
    table, expected = (
        LayeredTable(str(tmp_path), "key int, n int", ["key"], ["n"], fan_in=3),
        {},
    )
    for batch_id in range(14):
        batch = {100 + batch_id: 0, batch_id % 4: batch_id * 5 % 7}
        expected |= {key: max(n, expected.get(key, n)) for key, n in batch.items()}
        mtimes_before = get_file_mtimes(tmp_path, "*.parquet")
        for _ in range(1 + batch_id % 2):
            table.write(create_small_df(spark, batch.items(), table.schema), batch_id)
        if batch_id % 3 < 2:
            replaced_files = (
                mtimes_before.keys() - get_file_mtimes(tmp_path, "*.parquet").keys()
            )
            assert all(
                name.startswith(f"level=0/turn={batch_id % 3}/")
                for name in replaced_files
            )
    assert dict(rows(table.read(spark))) == expected
    assert len(get_file_mtimes(tmp_path, "*.parquet")) == 7


def test_step_is_reported_once_with_first_terminal_state(spark, rig):
    batches = [
        [
            make_poll_row(1, 3, "COMPLETED"),
            make_poll_row(1, 2, "FAILED"),
            make_poll_row(2, 2, "RUNNING"),
        ],
        [make_poll_row(2, 4, "RUNNING")],
        [
            make_poll_row(1, 20, "COMPLETED"),
            make_poll_row(2, 21, "CANCELLED"),
            make_poll_row(2, 21, "CANCELLED"),
        ],
    ]
    rig.run_with_crash(completions.report_steps, rig.deliver("step_polls", batches[0]))
    completions.report_steps(
        rig.deliver("step_polls", batches[1]), rig.output, rig.checkpoint
    )
    rig.run_with_crash(completions.report_steps, rig.deliver("step_polls", batches[2]))
    assert rows(completions.read_completed_steps(spark, rig.output)) == [
        (1, "FAILED", at(2), "details", 3600),
        (2, "CANCELLED", at(21), None, None),
    ]


def test_watermark_evicts_old_step_state(spark, rig):
    for batch in (
        [make_poll_row(1, 1, "FAILED"), make_poll_row(2, 10, "FAILED")],
        [
            make_poll_row(2, 11, "COMPLETED"),
            make_poll_row(3, 9, "FAILED"),
            make_poll_row(4, 2, "FAILED"),
        ],
    ):
        stream = rig.deliver("step_polls", batch)
        query = completions.report_steps(
            stream, rig.output, rig.checkpoint, forget_after="2 hours"
        )
    reported = rows(
        completions.read_completed_steps(spark, rig.output), "step_id", "state"
    )
    assert reported == [(1, "FAILED"), (2, "FAILED"), (3, "FAILED")]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_run_is_reported_after_all_steps_finish(spark, rig):
    batches = [
        (
            [make_submission_row(1, 10), make_submission_row(2, 10)],
            [make_poll_row(1, 1, "COMPLETED"), make_poll_row(3, 1, "FAILED")],
        ),
        (
            [make_submission_row(3, 20), make_submission_row(4, 30)],
            [make_poll_row(1, 2, "FAILED")],
        ),
        ([], [make_poll_row(2, 3, "COMPLETED"), make_poll_row(3, 3, "COMPLETED")]),
    ]
    reported = []
    for submissions, polls in batches:
        streams = rig.deliver("step_submissions", submissions), rig.deliver(
            "step_polls", polls
        )
        rig.run_with_crash(completions.report_runs, *streams)
        reported.append(rows(completions.read_completed_runs(spark, rig.output)))
    failed_run = (20, 1, False, at(0), at(1))
    successful_run = (10, 2, True, at(0), at(3))
    assert reported == [[], [failed_run], [successful_run, failed_run]]


def test_late_write_does_not_restore_deleted_document(spark, rig):
    def make_version_row(document_id: int, hour: int, body: str | None) -> tuple:
        return (10 * document_id + hour, "c", document_id, at(hour), at(23), body)

    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    mtimes_before = get_file_mtimes(scratch_dir)
    for batch in (
        [
            make_version_row(1, 2, None),
            make_version_row(2, 2, None),
            make_version_row(3, 2, "kept"),
        ],
        [
            make_version_row(1, 1, "late"),
            make_version_row(2, 3, "again"),
            make_version_row(3, 1, "late"),
        ],
    ):
        rig.run_with_crash(
            replica.replicate_documents, rig.deliver("document_versions", batch)
        )
    current_df = replica.read_current_documents(spark, rig.output)
    assert rows(current_df, "document_id", "body") == [(2, "again"), (3, "kept")]
    assert get_file_mtimes(scratch_dir) == mtimes_before


def test_totals_deduplicate_events_and_count_late_events_by_event_date(spark, rig):
    schema = "event_id string, event_time string, app_id string, revenue string"
    sale = ("1", "2022-01-08 02:00:00", None, "1.50")
    late_sale = ("2", "2010-05-05 12:00:00", "a", "")
    for batch in ([sale, sale], [sale, late_sale], [sale], [("3", *sale[1:])]):
        rig.run_with_crash(totals.keep_totals, rig.deliver("events", batch, schema))
    assert rows(totals.read_current_totals(spark, rig.output)) == [
        (date(2010, 5, 5), "a", 1, 0),
        (date(2022, 1, 7), None, 2, 300),
    ]
    assert not get_file_mtimes(f"{rig.checkpoint}/state")


def test_processing_time_trigger_picks_up_new_data_and_preserves_session_config(
    spark, rig
):
    conf_before = spark.conf.getAll
    stream = rig.deliver("step_polls", [make_poll_row(1, 1, "COMPLETED")])
    query = completions.report_steps(
        stream, rig.output, rig.checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        rig.deliver(
            "step_polls", [make_poll_row(1, 2, "FAILED"), make_poll_row(2, 2, "FAILED")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    reported = rows(
        completions.read_completed_steps(spark, rig.output), "step_id", "state"
    )
    assert reported == [(1, "COMPLETED"), (2, "FAILED")]
    assert spark.conf.getAll == conf_before
