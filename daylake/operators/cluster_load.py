"""Cluster load metrics computed from the step logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.operators import steps
from daylake.operators.ordered import OrderedGroups


def compute_concurrency(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute peak step concurrency, its timestamp and the longest wait per cluster and day.

    Each start contributes +1 and each end -1. The running sum in time order gives the number of
    running steps, which avoids a self-join on overlapping steps.
    """
    executed_steps = steps.with_terminal_state(
        submissions, polls, "started_at", "ended_at"
    ).filter(F.col("started_at") < F.col("ended_at"))
    wait_s = dates.whole_seconds_between("submitted_at", "started_at")
    start_end_events = F.stack(
        F.lit(2), "started_at", F.lit(1), wait_s, "ended_at", F.lit(-1), F.lit(None)
    )
    deltas = (
        executed_steps.select(
            "cluster_name", start_end_events.alias("instant", "change", "wait_s")
        )
        .groupBy("cluster_name", "instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") == 1).alias("n_started"),
            F.max("wait_s").alias("wait_s"),
        )
    )
    timeline = OrderedGroups.of(deltas, ["cluster_name"], ["instant"])
    peak = F.min(F.struct((-F.col("running")).alias("rank"), "instant"))
    return (
        timeline.with_running_sum("running", F.col("change"))
        .rows.filter(F.col("n_started") > 0)
        .groupBy("cluster_name", F.col("instant").cast("date").alias("start_day"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max("running").alias("peak_running"),
            peak["instant"].alias("peak_at"),
            F.max("wait_s").alias("max_wait_s"),
        )
    )


def duration_quantiles(
    submissions: DataFrame,
    polls: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate duration percentiles of completed steps per cluster.

    The relative rank error is at most ``1 / accuracy``.
    """
    durations = (
        steps.with_terminal_state(submissions, polls, "started_at", "ended_at")
        .filter(steps.has_completed())
        .select("cluster_name", steps.elapsed_seconds().alias("elapsed_s"))
        .filter(F.col("elapsed_s").isNotNull())
    )
    estimates = F.percentile_approx(
        "elapsed_s", [p / 100 for p in percentiles], accuracy
    )
    return durations.groupBy("cluster_name").agg(
        F.count("*").alias("n_steps"),
        *(estimates[i].alias(f"p{p}_s") for i, p in enumerate(percentiles)),
        F.max("elapsed_s").alias("max_s"),
    )
