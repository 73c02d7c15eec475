"""A small additive model, fitted and applied with aggregations and joins.

The prediction is the global mean plus one effect per factor, such as the job or the weekday.
Factors are fitted sequentially on the residuals of earlier factors. Each level's effect is shrunk
towards zero, more strongly when it has less supporting data (empirical Bayes), so uninformative
factors do not degrade predictions and unseen levels get a zero effect. Effects are stored in
tables, so factors can have any cardinality.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.operators.keyed import lookup
from daylake.runtime import materialize
from daylake.sources import folders, tables


def fit(
    examples: DataFrame,
    target: str,
    factors: Sequence[str],
    path: str,
    min_prior: float = 0,
    max_prior: float = math.inf,
) -> None:
    """Fit a model and save it to the new directory ``path``. Rows with a null target are ignored.

    Each effect is shrunk by a prior weight, which acts as a pseudo-count of zero-effect examples.
    The weight is estimated from the data, which is noisy with few levels, and is clamped between
    ``min_prior`` and ``max_prior``.
    """
    spark = examples.sparkSession
    y = F.col(target)
    n = F.col("n")
    group_stats = examples.filter(y.isNotNull()).groupBy(*factors)
    group_stats = group_stats.agg(
        F.count("*").alias("n"),
        _deterministic_sum(y).alias("total"),
        _deterministic_sum(y * y).alias("squares"),
    )
    group_stats = materialize(group_stats, "cells")
    mean = group_stats.select(
        F.try_divide(_deterministic_sum(F.col("total")), F.sum(n))
    ).first()[0]
    fitted_factors = [] if mean is None else list(factors)
    group_stats = group_stats.withColumn("prediction", F.lit(mean))
    for factor in fitted_factors:
        total = F.col("total")
        prediction = F.col("prediction")
        level_stats = group_stats.groupBy(factor).agg(
            F.sum(n).alias("n"),
            _deterministic_sum(total - n * prediction).alias("residual"),
            _deterministic_sum(
                F.col("squares") - 2 * total * prediction + n * prediction * prediction
            ).alias("squares"),
        )
        prior_weight = min(
            max(min_prior, _estimate_prior_weight(level_stats)), max_prior
        )
        effects = level_stats.select(
            factor, (F.col("residual") / (n + prior_weight)).alias("effect")
        )
        effects.write.parquet(f"{path}/{factor}")
        group_stats = _add_effect(group_stats, factor, path)
    folders.create_text_file(
        spark,
        f"{path}/model.json",
        json.dumps({"mean": mean, "factors": fitted_factors}),
    )


def predict(df: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``prediction``, which is null if the model had no training data."""
    model = json.loads(folders.read_text(df.sparkSession, f"{path}/model.json"))
    df = df.withColumn("prediction", F.lit(model["mean"]).cast("double"))
    for factor in model["factors"]:
        df = _add_effect(df, factor, path)
    return df


def _add_effect(df: DataFrame, factor: str, path: str) -> DataFrame:
    schema = f"{factor} {df.schema[factor].dataType.simpleString()}, effect double"
    effects = tables.read_table(df.sparkSession, f"{path}/{factor}", schema)
    prediction = F.col("prediction") + F.zeroifnull("effect")
    return (
        lookup(df, effects, [factor])
        .withColumn("prediction", prediction)
        .drop("effect")
    )


def _estimate_prior_weight(level_stats: DataFrame) -> float:
    """Estimate the ratio of within-level to between-level variance using one-way ANOVA."""
    n = F.col("n")
    n_levels, n_examples, sum_of_n_squared, ss_between, ss_total = level_stats.select(
        F.count("*"),
        F.sum(n),
        _deterministic_sum(n.cast("double") * n),
        _deterministic_sum(F.col("residual") ** 2 / n),
        _deterministic_sum(F.col("squares")),
    ).first()
    if n_levels == 1:
        return 0.0
    var_within = max(0.0, ss_total - ss_between) / max(1, n_examples - n_levels)
    var_between = (ss_between - (n_levels - 1) * var_within) / (
        n_examples - sum_of_n_squared / n_examples
    )
    return var_within / var_between if var_between > 0 else math.inf


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals, because a floating-point sum depends on row order."""
    return F.sum(value.cast("decimal(38,10)")).cast("double")
