"""Status reports for cluster steps, built from step submissions and monitoring polls.

A step's *terminal poll* is its earliest poll in a terminal state. Later polls may repeat or
contradict it, but do not change the outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.functions.text import ColumnOrName
from daylake.operators.keyed import earliest_per_key, latest_per_key, lookup
from daylake.operators.ordered import OrderedGroups

# State and failure action names as defined by the cluster service.
TERMINAL_STATES = ("COMPLETED", "FAILED", "CANCELLED", "INTERRUPTED")
FAILURE_STATES = ("FAILED", "INTERRUPTED")
CANCEL_AND_WAIT = "CANCEL_AND_WAIT"

POLL_ORDER = ("observed_at", "poll_id")


def is_terminal() -> Column:
    """Return whether ``state`` is a terminal state. Never null."""
    return F.col("state").isNotNull() & F.col("state").isin(*TERMINAL_STATES)


def has_completed() -> Column:
    """Return whether ``state`` indicates success."""
    return F.col("state") == "COMPLETED"


def has_failed() -> Column:
    """Return whether ``state`` indicates failure. Cancellation does not count as failure."""
    return F.col("state").isin(*FAILURE_STATES)


def parse_job_name(step_name: ColumnOrName = "step_name") -> Column:
    """Extract the job name by removing the run date suffix from a step name."""
    return F.regexp_replace(step_name, r"_[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "")


def parse_run_date(step_name: ColumnOrName = "step_name") -> Column:
    """Parse the run date suffix of a step name; null unless it is a valid date in 2000-2099."""
    date_text = F.regexp_extract(step_name, r"_([0-9]{2}/[0-9]{2}/20[0-9]{2})\z", 1)
    return dates.parse_run_date(date_text)


def elapsed_seconds() -> Column:
    """Return a finished step's runtime in whole seconds; null if cancelled or a time is missing."""
    has_run = is_terminal() & (F.col("state") != "CANCELLED")
    return F.when(has_run, dates.whole_seconds_between("started_at", "ended_at"))


def outcome_columns() -> list[Column]:
    """Return a poll's ``failure_details`` (null unless ``FAILED``) and ``elapsed_s`` columns."""
    details = F.when(F.col("state") == "FAILED", F.col("failure_details"))
    return [details.alias("failure_details"), elapsed_seconds().alias("elapsed_s")]


def with_terminal_state(
    submissions: DataFrame, polls: DataFrame, *columns: str
) -> DataFrame:
    """Add ``state``, ``observed_at`` and ``columns`` from each step's terminal poll, if any."""
    terminal = polls.filter(is_terminal()).select(
        "step_id", "state", *POLL_ORDER, *columns
    )
    return submissions.join(
        earliest_per_key(terminal, ["step_id"], POLL_ORDER), "step_id", "left"
    )


def build_step_report(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Report each step's position in its run, final or latest state, failure details and runtime."""
    sort_key = F.struct(*POLL_ORDER)
    status = F.struct("state", *outcome_columns())
    final_status = F.coalesce(
        F.min_by(status, F.when(is_terminal(), sort_key)), F.max_by(status, sort_key)
    )
    step_statuses = (
        polls.groupBy("step_id")
        .agg(final_status.alias("final"))
        .select("step_id", "final.*")
    )
    run_sizes = submissions.groupBy("run_id").agg(F.count("*").alias("n_steps"))
    return (
        lookup(submissions, run_sizes, ["run_id"])
        .join(step_statuses, "step_id", "left")
        .select(
            "step_id",
            "run_id",
            "step_name",
            "step_no",
            "n_steps",
            "state",
            is_terminal().alias("is_terminal"),
            "failure_details",
            "elapsed_s",
        )
    )


def compute_run_outcomes(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each run's worst step outcome, in the order failed, open, cancelled, completed."""
    n_failed = F.count_if(has_failed())
    n_open = F.count_if(F.col("state").isNull())
    n_cancelled = F.count_if(F.col("state") == "CANCELLED")
    outcome = (
        F.when(n_failed > 0, "failed")
        .when(n_open > 0, "open")
        .when(n_cancelled > 0, "cancelled")
        .otherwise("completed")
    )
    first_failure = F.min(F.when(has_failed(), F.struct("step_no", "step_id")))
    wall_s = dates.whole_seconds_between(F.min("submitted_at"), F.max("observed_at"))
    return (
        with_terminal_state(submissions, polls)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(has_completed()).alias("n_completed"),
            n_failed.alias("n_failed"),
            n_cancelled.alias("n_cancelled"),
            n_open.alias("n_open"),
            outcome.alias("outcome"),
            first_failure["step_id"].alias("first_failed_step"),
            F.when(n_open == 0, wall_s).alias("wall_s"),
        )
    )


def find_cancellation_causes(submissions: DataFrame, polls: DataFrame) -> DataFrame:
    """Match each cancelled step to the failed step that cancelled it and must be fixed first.

    A step submitted with ``CANCEL_AND_WAIT`` cancels the rest of its run when it fails. If there is
    no such earlier step, the cause is null: the step was cancelled another way, perhaps manually.
    """
    steps = with_terminal_state(submissions, polls)
    position = F.struct("step_no", "step_id", "step_name")
    blockers = (
        steps.filter(has_failed() & (F.col("action_on_failure") == CANCEL_AND_WAIT))
        .groupBy("run_id")
        .agg(F.min(position).alias("blocker"))
    )
    cause = F.when(F.col("blocker") < position, F.col("blocker"))
    return lookup(
        steps.filter(F.col("state") == "CANCELLED"), blockers, ["run_id"]
    ).select(
        "step_id",
        "run_id",
        "step_name",
        cause["step_id"].alias("cause_step_id"),
        cause["step_name"].alias("cause_step_name"),
    )


def find_stuck_steps(
    submissions: DataFrame, polls: DataFrame, timeout_s: int = 3600
) -> DataFrame:
    """Find steps with no terminal poll that have not been polled for over ``timeout_s`` seconds.

    The latest timestamp in the logs is used as the current time, so the report is reproducible.
    """
    timestamps = polls.select("observed_at").union(submissions.select("submitted_at"))
    as_of = timestamps.select(F.max("observed_at")).scalar()
    latest_polls = latest_per_key(
        polls.select("step_id", "state", *POLL_ORDER).distinct(),
        ["step_id"],
        POLL_ORDER,
        F.count("*").alias("n_polls"),
        F.bool_or(is_terminal()).alias("has_ended"),
    )
    return (
        submissions.join(latest_polls, "step_id", "left")
        .filter(~F.col("has_ended").eqNullSafe(True))
        .withColumn("last_seen", F.coalesce("observed_at", "submitted_at"))
        .withColumn("silence", dates.seconds_between("last_seen", as_of))
        .filter(F.col("silence") > timeout_s)
        .select(
            "step_id",
            "cluster_name",
            F.col("state").alias("last_state"),
            "last_seen",
            F.floor("silence").cast("long").alias("silent_s"),
            F.zeroifnull("n_polls").alias("n_polls"),
        )
    )


def compute_state_intervals(polls: DataFrame) -> DataFrame:
    """Collapse each step's consecutive polls in the same state into one row per interval.

    An interval ends when the next one is first observed, so a step's last interval has no duration.
    """
    state = F.col("state")
    observed_at = F.col("observed_at")
    unique_polls = (
        polls.filter(state.isNotNull())
        .select("step_id", "state", *POLL_ORDER)
        .distinct()
    )
    is_transition = ~state.eqNullSafe(F.col("previous_state"))
    numbered = (
        OrderedGroups.of(unique_polls, ["step_id"], POLL_ORDER)
        .with_previous("previous_state", state)
        .with_running_sum("own_span", is_transition.cast("int"))
        .rows
    )
    # The poll that opens an interval also closes the previous one, so it belongs to both groups.
    own_span = F.col("own_span").cast("int")
    closes_previous = is_transition & (own_span > 1)
    spans = F.when(closes_previous, F.array(own_span - 1, own_span)).otherwise(
        F.array(own_span)
    )
    is_own_span = F.col("span_no") == own_span
    first_seen = F.min(F.when(is_own_span, observed_at))
    return (
        numbered.withColumn("span_no", F.explode(spans))
        .withColumn(
            "state", F.when(is_own_span, state).otherwise(F.col("previous_state"))
        )
        .groupBy("step_id", "span_no", "state")
        .agg(
            first_seen.alias("first_seen"),
            F.max(F.when(is_own_span, observed_at)).alias("last_seen"),
            F.count_if(is_own_span).alias("n_polls"),
            dates.whole_seconds_between(
                first_seen, F.max(F.when(~is_own_span, observed_at))
            ).alias("duration_s"),
        )
    )
