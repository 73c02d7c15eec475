"""Health metrics for scheduled jobs, computed from the step logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.functions.text import empty_to_null
from daylake.operators import steps
from daylake.operators.ordered import OrderedGroups
from daylake.runtime import create_small_df
from daylake.sources.manifest import Dataset

SUBMISSION_ORDER = ("submitted_at", "step_id")


def compute_job_reliability(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute each job's failure rate, longest failure streak and exact median duration."""
    step_results = steps.with_terminal_state(
        submissions, polls, "started_at", "ended_at"
    ).select(
        steps.parse_job_name().alias("job"),
        *SUBMISSION_ORDER,
        "state",
        F.when(steps.has_completed(), steps.elapsed_seconds()).alias("elapsed_s"),
    )
    history = OrderedGroups.of(step_results, ["job"], SUBMISSION_ORDER)
    # Failures with the same number of preceding successes form one streak.
    streaks = (
        history.with_running_sum("n_successes", steps.has_completed().cast("int"))
        .rows.groupBy("job", "n_successes")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(steps.has_failed()).alias("failures"),
        )
    )
    n_completed = F.max("n_successes")
    n_failed = F.sum("failures")
    totals = streaks.groupBy("job").agg(
        F.sum("steps").alias("n_steps"),
        n_completed.alias("n_completed"),
        n_failed.alias("n_failed"),
        F.try_divide(n_failed, n_completed + n_failed).alias("failure_rate"),
        F.max("failures").alias("longest_streak"),
    )
    return totals.join(_compute_median_elapsed(history.rows), "job", "left")


def build_rerun_plan(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """List the dates each job needs to backfill between its first and last run dates.

    ``reason`` is ``NEVER_SUBMITTED``, ``UNFINISHED`` or the terminal state of the latest attempt.
    """
    last_attempt = F.max(F.struct(*SUBMISSION_ORDER, "state"))
    attempts = (
        _get_steps_with_run_date(submissions, polls)
        .groupBy("job", "run_date")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(steps.has_completed()).alias("n_completed"),
            last_attempt.alias("last"),
        )
    )
    next_date = F.lead("run_date").over(Window.partitionBy("job").orderBy("run_date"))
    was_attempted = F.col("day") == F.col("run_date")
    reason = F.when(was_attempted, F.coalesce("last.state", F.lit("UNFINISHED")))
    return (
        attempts.withColumn("until", F.coalesce(F.date_sub(next_date, 1), "run_date"))
        .withColumn("day", F.explode(F.sequence("run_date", "until")))
        .filter(~was_attempted | (F.col("n_completed") == 0))
        .select(
            "job",
            F.col("day").alias("run_date"),
            reason.otherwise("NEVER_SUBMITTED").alias("reason"),
            F.when(was_attempted, F.col("n_attempts")).otherwise(0).alias("n_attempts"),
            F.when(was_attempted, F.col("last.step_id")).alias("last_step_id"),
        )
    )


def check_freshness(
    datasets: Sequence[Dataset],
    submissions: DataFrame,
    polls: DataFrame,
    grace_days: int = 1,
) -> DataFrame:
    """Report the lag in days between each dataset's last completed run date and the as-of date.

    The as-of date is the business date of the latest submission. ``verdict`` is ``fresh``,
    ``stale`` (more than ``grace_days`` behind) or ``never``.
    """
    dataset_tables = [
        (dataset.name, dataset.table_name) for dataset in datasets if dataset.table_name
    ]
    dataset_submissions = submissions.filter(
        steps.parse_job_name().isin([table for _, table in dataset_tables])
    )
    run_stats = (
        _get_steps_with_run_date(dataset_submissions, polls)
        .groupBy(F.col("job").alias("table_name"))
        .agg(
            F.count("*").alias("n_steps"),
            F.max(F.when(steps.has_completed(), F.col("run_date"))).alias(
                "last_run_date"
            ),
        )
    )
    as_of_date = submissions.select(dates.business_date(F.max("submitted_at"))).scalar()
    days_behind = F.col("days_behind")
    verdict = (
        F.when(days_behind.isNull(), "never")
        .when(days_behind > grace_days, "stale")
        .otherwise("fresh")
    )
    return (
        create_small_df(
            submissions.sparkSession, dataset_tables, "name string, table_name string"
        )
        .join(run_stats, "table_name", "left")
        .select(
            "name",
            "table_name",
            F.zeroifnull("n_steps").alias("n_steps"),
            "last_run_date",
        )
        .withColumn("days_behind", F.date_diff(as_of_date, "last_run_date"))
        .withColumn("verdict", verdict)
    )


def group_failures_by_signature(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Group failed steps by signature: the first line of ``failure_details``, with numbers masked."""
    first_line = F.regexp_extract("failure_details", r"\A[^\r\n]*+", 0)
    signature = empty_to_null(F.regexp_replace(F.trim(first_line), "[0-9]+", "#"))
    polls_with_signature = polls.withColumn(
        "signature", F.coalesce(signature, F.lit("(none)"))
    )
    return (
        steps.with_terminal_state(submissions, polls_with_signature, "signature")
        .filter(F.col("state") == "FAILED")
        .groupBy("signature")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_distinct(steps.parse_job_name()).alias("n_jobs"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
    )


def _get_steps_with_run_date(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    parsed_submissions = submissions.withColumns(
        {"job": steps.parse_job_name(), "run_date": steps.parse_run_date()}
    )
    return steps.with_terminal_state(
        parsed_submissions.filter(F.col("run_date").isNotNull()), polls
    )


def _compute_median_elapsed(history: DataFrame) -> DataFrame:
    """Compute each job's exact median duration.

    Uses a histogram of whole seconds, whose size does not grow with the number of steps.
    """
    histogram = history.dropna(subset=["elapsed_s"]).groupBy("job", "elapsed_s").count()
    job_window = Window.partitionBy("job")
    cumulative_count = F.col("reached")
    half_count = F.col("half")
    return (
        histogram.withColumn(
            "reached", F.sum("count").over(job_window.orderBy("elapsed_s"))
        )
        .withColumn("half", F.sum("count").over(job_window) / 2)
        .filter(
            (cumulative_count >= half_count)
            & (cumulative_count - F.col("count") <= half_count)
        )
        .groupBy("job")
        .agg(F.avg("elapsed_s").alias("median_elapsed_s"))
    )
