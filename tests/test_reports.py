"""Report tests using datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from daylake.operators import (
    cluster_load,
    inventory,
    invoices,
    job_health,
    profiling,
    steps,
)
from daylake.plans.inputs import TABLES
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE
from tests.support import rows

JAN = {day: date(2022, 1, day) for day in range(1, 13)}


def at(minute: int) -> datetime:
    return datetime(2022, 1, 7) + timedelta(minutes=minute)


@pytest.fixture
def logs_of(spark):
    def make_logs(*step_specs: tuple):
        """Build one run's submissions and polls from (name, last state, start minute, end minute)."""
        submissions, polls = [], []
        for n, (name, state, start, end) in enumerate(step_specs, start=1):
            submissions.append(
                (n, 1, n, name, "cluster", "CANCEL_AND_WAIT", None, at(0))
            )
            polls.append((n, n, at(end), state, at(start), at(end), None))
        return (
            create_small_df(spark, submissions, TABLES["step_submissions"]),
            create_small_df(spark, polls, TABLES["step_polls"]),
        )

    return make_logs


def test_cancelled_step_does_not_reset_failure_streak(logs_of):
    states = [
        "FAILED",
        "COMPLETED",
        "FAILED",
        "CANCELLED",
        "INTERRUPTED",
        "COMPLETED",
        "RUNNING",
    ]
    logs = logs_of(*(("job", state, 0, n) for n, state in enumerate(states)))
    assert rows(job_health.compute_job_reliability(*logs)) == [
        ("job", 7, 2, 3, 0.6, 2, 180.0)
    ]


def test_rerun_plan_includes_skipped_failed_and_unfinished_dates(logs_of):
    attempts = [
        (1, "COMPLETED"),
        (1, "FAILED"),
        (3, "FAILED"),
        (4, "FAILED"),
        (4, "RUNNING"),
    ]
    logs = logs_of(*((f"job_0{day}/01/2022", state, 0, 1) for day, state in attempts))
    assert rows(job_health.build_rerun_plan(*logs)) == [
        ("job", JAN[2], "NEVER_SUBMITTED", 0, None),
        ("job", JAN[3], "FAILED", 1, 3),
        ("job", JAN[4], "UNFINISHED", 2, 5),
    ]


def test_concurrency_spans_midnight_and_excludes_step_end_time(logs_of):
    intervals = [(0, 10), (10, 20), (1430, 1500), (1450, 1460)]
    logs = logs_of(*(("job", "COMPLETED", start, end) for start, end in intervals))
    assert rows(
        cluster_load.compute_concurrency(*logs), "start_day", "peak_running", "peak_at"
    ) == [
        (JAN[7], 1, at(0)),
        (JAN[8], 2, at(1450)),
    ]


def test_cancellation_is_attributed_only_to_earlier_failure(logs_of):
    logs = logs_of(
        *(("job", state, 0, 1) for state in ("CANCELLED", "FAILED", "CANCELLED"))
    )
    causes_df = steps.find_cancellation_causes(*logs)
    assert rows(causes_df, "step_id", "cause_step_id") == [(1, None), (3, 2)]
    assert rows(steps.compute_run_outcomes(*logs), "outcome", "first_failed_step") == [
        ("failed", 2)
    ]


def test_reentered_state_starts_new_interval(spark):
    states = ["RUNNING", None, "RUNNING", "FAILED", "RUNNING"]
    polls = [(n, 1, at(n), state, None, None, None) for n, state in enumerate(states)]
    intervals_df = steps.compute_state_intervals(
        create_small_df(spark, polls * 2, TABLES["step_polls"])
    )
    assert rows(intervals_df, "span_no", "state", "n_polls", "duration_s") == [
        (1, "RUNNING", 2, 180),
        (2, "FAILED", 1, 60),
        (3, "RUNNING", 1, None),
    ]


def test_volume_anomalies_use_trailing_week_median_as_baseline(spark):
    volumes = dict(zip(JAN.values(), [4, 4, 4, 4, 4, 4, 100, 2, 1, 9, 0]))
    records = [("app", day) for day, n in volumes.items() for _ in range(n)] + [
        (None, JAN[11])
    ]
    df = create_small_df(spark, records, f"app string, {LOAD_DATE} date")
    actual = rows(profiling.detect_volume_anomalies(df, "app"), LOAD_DATE, "verdict")
    expected = ["no_baseline"] * 7 + ["ok", "low", "high", "missing"]
    assert [verdict for _, verdict in actual] == expected


def test_checksum_ignores_row_order_but_detects_content_changes(spark):
    partitions = {
        "original": [("ab", ""), ("c", "d")],
        "reordered": [("c", "d"), ("ab", "")],
        "shifted": [("a", "b"), ("c", "d")],
        "nulled": [("ab", None), ("c", "d")],
        "tripled": [("ab", ""), *[("c", "d")] * 3],
    }
    records = [(name, *row) for name in partitions for row in partitions[name]]
    df = create_small_df(spark, records, "name string, x string, y string")
    checksums = dict(
        rows(
            profiling.compute_partition_checksums(df, ["x", "y"], "name"),
            "name",
            "checksum",
        )
    )
    assert (
        checksums["original"] == checksums["reordered"]
        and len(set(checksums.values())) == 4
    )


def test_redelivery_diff_counts_each_duplicate_invoice(spark):
    invoice_a = '{"invoice_id": "A", "total": 1.5}'
    invoice_b = '{"invoice_id": "B"}'
    invoice_a_string_total = (
        '{"total": "1.50", "invoice_id": "A", "note": "not compared"}'
    )
    bodies = [
        f"[{invoice_a}, {invoice_a}, {invoice_b}]",
        f"[{invoice_b}, {invoice_b}, {invoice_a_string_total}]",
    ]
    deliveries = [(n, "S", JAN[7], at(n), body) for n, body in enumerate(bodies)]
    diff_df = invoices.redelivery_diff(
        create_small_df(spark, deliveries, TABLES["invoice_files"])
    )
    assert rows(diff_df, "n_kept", "n_added", "n_removed", "same_bytes") == [
        (2, 1, 1, False)
    ]


def test_landing_gaps_ignore_marker_and_empty_files(spark):
    sizes = {"20220101/x": 1, "20220102/_SUCCESS": 1, "20220103/x": 0, "20220105/x": 1}
    objects = [("b", f"feed/{key}", n_bytes) for key, n_bytes in sizes.items()]
    listing_df = create_small_df(
        spark, objects, "bucket string, object_key string, n_bytes long"
    )
    assert rows(inventory.find_landing_gaps(listing_df)) == [
        ("b", "feed", JAN[2], JAN[4], 3)
    ]
