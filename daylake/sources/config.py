"""Read JSON job configs, substituting the ``{env}`` placeholder with the environment name."""

import json

from pyspark.sql import SparkSession

from daylake.schemas import ENVIRONMENTS
from daylake.sources import folders


def substitute_environment(text: str, env: str) -> str:
    """Validate the environment name and substitute it for every ``{env}`` in ``text``."""
    if env not in ENVIRONMENTS:
        raise ValueError(
            f"the environment must be one of {', '.join(ENVIRONMENTS)}, not {env!r}"
        )
    return text.replace("{env}", env)


def read_config(spark: SparkSession, path: str, env: str) -> dict:
    """Read an environment's config, substituting ``{env}`` in both the path and the content."""
    return json.loads(
        substitute_environment(
            folders.read_text(spark, substitute_environment(path, env)), env
        )
    )
