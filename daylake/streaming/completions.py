"""Report each step and run completion exactly once.

There is no watermark by default, because a terminal poll may be duplicated or arrive arbitrarily
long after its submission. The state store therefore retains one small row per step indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daylake.functions import dates
from daylake.operators import steps
from daylake.runtime import as_struct
from daylake.streaming.batches import (
    BatchTable,
    RollingTable,
    first_seen_in_this_batch,
    group_with_batch_time,
    run_batches,
)

_STEP_SCHEMA = "step_id long, state string, observed_at timestamp_ntz, failure_details string, elapsed_s long"
_RUN_SCHEMA = (
    "run_id long, n_steps long, succeeded boolean, submitted_at timestamp_ntz, "
    "finished_at timestamp_ntz"
)
_TALLY_SCHEMA = (
    "run_id long, n_steps long, n_ended long, n_completed long, submitted_at timestamp_ntz, "
    "finished_at timestamp_ntz"
)


def stream_step_completions(
    polls: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Return an update-mode stream containing the first terminal poll for each step.

    A watermark delay such as ``forget_after="1 day"`` bounds the state at the cost of exactness:
    polls later than the watermark are dropped, duplicates arriving after the delay are emitted
    again, and any of a step's terminal polls within a batch may be selected.
    """
    terminal_polls_df = polls.filter(steps.is_terminal()).select(
        "step_id",
        F.struct(*steps.POLL_ORDER, "state", *steps.outcome_columns()).alias("ending"),
    )
    if forget_after:
        timestamped_df = terminal_polls_df.withColumn(
            "seen", dates.as_instant("ending.observed_at")
        )
        deduplicated_df = timestamped_df.withWatermark(
            "seen", forget_after
        ).dropDuplicatesWithinWatermark(["step_id"])
    else:
        deduplicated_df = (
            group_with_batch_time(terminal_polls_df, "step_id")
            .agg(
                F.min("ending").alias("ending"),
                first_seen_in_this_batch().alias("is_new"),
            )
            .filter("is_new")
        )
    return deduplicated_df.select("step_id", "ending.*").select(
        as_struct(_STEP_SCHEMA).names
    )


def report_steps(
    polls: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Append each step completion once to the table read by :func:`read_completed_steps`."""
    output_table = BatchTable(output_path, _STEP_SCHEMA)
    return run_batches(
        stream_step_completions(polls, forget_after),
        output_table.write,
        checkpoint,
        every,
    )


def read_completed_steps(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the step completions reported so far."""
    return BatchTable(output_path, _STEP_SCHEMA).read(spark)


def report_runs(
    submissions: DataFrame,
    polls: DataFrame,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append runs whose steps are all terminal to the table read by :func:`read_completed_runs`.

    A run's submissions must arrive in one batch; its polls may arrive before or after them.
    Submissions are matched to terminal polls in per-step streaming state and then aggregated by
    run, so even a run with a million steps is never collected in one place.
    """
    output_table = BatchTable(output_path, _RUN_SCHEMA)
    run_totals_table = RollingTable(f"{checkpoint}/run-tallies", _TALLY_SCHEMA)
    is_finished = F.col("n_ended") == F.col("n_steps")

    def update_run_totals(deltas_df: DataFrame, batch_id: int) -> None:
        spark = deltas_df.sparkSession
        active_runs_df = run_totals_table.read(spark, batch_id - 1).filter(~is_finished)
        updated_totals_df = (
            active_runs_df.unionByName(deltas_df)
            .groupBy("run_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_steps", "n_ended", "n_completed")
                ),
                F.min("submitted_at").alias("submitted_at"),
                F.max("finished_at").alias("finished_at"),
            )
        )
        run_totals_table.write(updated_totals_df, batch_id)
        succeeded = (F.col("n_completed") == F.col("n_steps")).alias("succeeded")
        finished_runs_df = run_totals_table.read(spark, batch_id).filter(is_finished)
        output_table.write(
            finished_runs_df.select(
                "run_id", "n_steps", succeeded, "submitted_at", "finished_at"
            ),
            batch_id,
        )

    return run_batches(
        _compute_step_deltas(submissions, polls), update_run_totals, checkpoint, every
    )


def read_completed_runs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the run completions reported so far."""
    return BatchTable(output_path, _RUN_SCHEMA).read(spark)


def _compute_step_deltas(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Return run total increments for steps newly submitted or newly matched to a terminal poll."""
    submitted_df = submissions.select(
        "step_id", F.struct("run_id", "submitted_at").alias("sent")
    )
    terminal_polls_df = polls.filter(steps.is_terminal()).select(
        "step_id",
        F.struct(*steps.POLL_ORDER, steps.has_completed().alias("well")).alias("ended"),
    )
    step_state_df = group_with_batch_time(
        submitted_df.unionByName(terminal_polls_df, allowMissingColumns=True), "step_id"
    ).agg(
        F.min("sent").alias("sent"),
        F.min("ended").alias("ended"),
        first_seen_in_this_batch(F.isnotnull("sent")).alias("just_sent"),
        first_seen_in_this_batch(F.isnotnull("ended")).alias("just_ended"),
    )
    has_terminal_poll = F.isnotnull("ended")
    return step_state_df.filter(
        F.isnotnull("sent") & (F.col("just_sent") | F.col("just_ended"))
    ).select(
        "sent.*",
        F.col("just_sent").cast("long").alias("n_steps"),
        has_terminal_poll.cast("long").alias("n_ended"),
        (has_terminal_poll & F.col("ended.well")).cast("long").alias("n_completed"),
        F.col("ended.observed_at").alias("finished_at"),
    )
