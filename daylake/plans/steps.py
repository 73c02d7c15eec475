"""Plans over the cluster's logs, ``step_submissions`` and ``step_polls``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import as_run_date
from daylake.jobs import forecasts
from daylake.operators import cluster_load, job_health, step_arguments, steps
from daylake.plans.inputs import read_step_logs, table
from daylake.runtime import new_scratch_path

# The models are trained on steps submitted before this cutoff date and score the rest.
FORECAST_FROM = "17/01/2022"


def step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's position, state, failure details and elapsed time."""
    return steps.build_step_report(*read_step_logs(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one outcome per run, so a run with a failed step is not reported as successful."""
    return steps.compute_run_outcomes(*read_step_logs(spark, data_dir))


def cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the failed step that caused each cancellation."""
    return steps.find_cancellation_causes(*read_step_logs(spark, data_dir))


def stuck_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished steps that have not been polled for over an hour."""
    return steps.find_stuck_steps(*read_step_logs(spark, data_dir))


def step_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's state transitions and the time spent in each state."""
    return steps.compute_state_intervals(table(spark, data_dir, "step_polls"))


def audit_step_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each step's command-line arguments and report validation errors."""
    return step_arguments.audit_arguments(table(spark, data_dir, "step_submissions"))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate, longest failure streak and median run time per job."""
    return job_health.compute_job_reliability(*read_step_logs(spark, data_dir))


def rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run dates that still need a successful run for each job."""
    return job_health.build_rerun_plan(*read_step_logs(spark, data_dir))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed steps by error signature and count the affected jobs."""
    return job_health.group_failures_by_signature(*read_step_logs(spark, data_dir))


def cluster_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak step concurrency and maximum wait time per cluster and day."""
    return cluster_load.compute_concurrency(*read_step_logs(spark, data_dir))


def approx_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail run times per cluster, for tuning timeouts."""
    return cluster_load.duration_quantiles(*read_step_logs(spark, data_dir))


def predict_step_duration(
    spark: SparkSession, data_dir: str, later_from: str = FORECAST_FROM
) -> DataFrame:
    """Train and save a model on earlier steps, then predict each later step's run time."""
    train_df, scoring_df, polls = _split_by_time(
        *read_step_logs(spark, data_dir), later_from
    )
    model_path = new_scratch_path(spark, "duration-model")
    forecasts.train_duration_model(train_df, polls, model_path)
    return forecasts.predict_durations(scoring_df, model_path)


def predict_step_failure(
    spark: SparkSession, data_dir: str, later_from: str = FORECAST_FROM
) -> DataFrame:
    """Train and save a model on earlier steps, then predict later steps' failure probability."""
    train_df, scoring_df, polls = _split_by_time(
        *read_step_logs(spark, data_dir), later_from
    )
    model_path = new_scratch_path(spark, "failure-model")
    forecasts.train_failure_model(train_df, polls, model_path)
    return forecasts.predict_failures(scoring_df, model_path)


def _split_by_time(
    submissions: DataFrame, polls: DataFrame, later_from: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    is_before_cutoff = F.col("submitted_at") < F.lit(as_run_date(later_from)).cast(
        "timestamp_ntz"
    )
    return (
        submissions.filter(is_before_cutoff),
        submissions.filter(~is_before_cutoff),
        polls,
    )
