"""Parse the command-line arguments of submitted steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions import dates
from daylake.schemas import DEFAULT_ENVIRONMENT, ENVIRONMENTS

# Command-line options of a load job.
ENV_OPTION = "--env"
DOCUMENT_STORE_OPTION = "--env_mongo"
RUN_DATE_OPTION = "--data_atualizacao"
CONFIG_OPTION = "--arquivo_config"


def uses_document_store() -> Column:
    """Return whether ``args`` includes the document store option. Never null."""
    return F.array_contains("args", DOCUMENT_STORE_OPTION).eqNullSafe(True)


def audit_arguments(submissions: DataFrame) -> DataFrame:
    """Parse each step's script, environment, config and run date, and report its first ``problem``.

    Options are parsed as the jobs parse them: the last occurrence wins and defaults apply.
    ``days_back`` shows run dates that were stale when the step was submitted.
    """
    reversed_args = F.col("backwards")

    def get_option_value(option: str) -> Column:
        position = F.array_position(reversed_args, option).cast("int")
        return F.get(reversed_args, position - 2)

    run_date = dates.run_date_or_yesterday(
        get_option_value(RUN_DATE_OPTION), "submitted_at"
    )
    parsed = submissions.withColumn(
        "backwards", F.reverse(F.array_compact("args"))
    ).select(
        "step_id",
        F.get(F.filter("args", lambda arg: arg.endswith(".py")), 0).alias("script"),
        F.coalesce(get_option_value(ENV_OPTION), F.lit(DEFAULT_ENVIRONMENT)).alias(
            "env"
        ),
        get_option_value(CONFIG_OPTION).alias("config_path"),
        uses_document_store().alias("uses_documents"),
        run_date.alias("run_date"),
        "submitted_at",
    )
    problem = (
        F.when(F.col("script").isNull(), "no_script")
        .when(~F.col("env").isin(*ENVIRONMENTS), "bad_env")
        .when(F.col("run_date").isNull(), "bad_date")
        .when(F.col("config_path").isNull(), "no_config")
    )
    days_back = F.date_diff(dates.business_date("submitted_at"), "run_date")
    return parsed.withColumns({"days_back": days_back, "problem": problem}).drop(
        "submitted_at"
    )
