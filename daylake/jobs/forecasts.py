"""Models that predict a step's duration and failure probability from step history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.operators import effects, steps
from daylake.operators.step_arguments import uses_document_store


def train_duration_model(
    submissions: DataFrame, polls: DataFrame, model_path: str
) -> None:
    """Fit the log duration of completed steps on their job and the weekday they load."""
    seconds = dates.seconds_between("started_at", "ended_at")
    log_seconds = F.when(steps.has_completed() & (seconds > 0), F.ln(seconds))
    history = steps.with_terminal_state(
        _build_features(submissions), polls, "started_at", "ended_at"
    )
    effects.fit(
        history.withColumn("y", log_seconds), "y", ["job", "weekday"], model_path
    )


def predict_durations(submissions: DataFrame, model_path: str) -> DataFrame:
    """Predict each step's typical duration, ``predicted_s``; one second without training data."""
    seconds = F.exp(F.zeroifnull("prediction"))
    predictions = effects.predict(_build_features(submissions), model_path)
    return predictions.select("step_id", "job", seconds.alias("predicted_s"))


def train_failure_model(
    submissions: DataFrame, polls: DataFrame, model_path: str
) -> None:
    """Fit failure rates, first by whether a step uses the document store, then by its job."""
    failed = F.when(steps.has_failed(), 1.0).when(steps.has_completed(), 0.0)
    history = steps.with_terminal_state(_build_features(submissions), polls).withColumn(
        "y", failed
    )
    effects.fit(
        history, "y", ["uses_documents", "job"], model_path, min_prior=1, max_prior=4
    )


def predict_failures(submissions: DataFrame, model_path: str) -> DataFrame:
    """Predict each step's failure probability, ``p_failure``; zero if no step has ever ended."""
    probability = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    predictions = effects.predict(_build_features(submissions), model_path)
    return predictions.select("step_id", "job", probability.alias("p_failure"))


def _build_features(submissions: DataFrame) -> DataFrame:
    run_date = F.coalesce(steps.parse_run_date(), dates.business_date("submitted_at"))
    return submissions.select(
        "step_id",
        steps.parse_job_name().alias("job"),
        F.weekday(run_date).alias("weekday"),
        uses_document_store().alias("uses_documents"),
    )
