"""Tests comparing sketches to exact results and forecasts to baselines on held-out steps."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from daylake.operators import effects, sketches
from daylake.plans import events, events_sql, steps
from daylake.plans.steps_sql import STEPS_CTE
from daylake.runtime import create_small_df
from daylake.schemas import LOAD_DATE
from tests.support import rows, run_sql


def test_device_estimates_are_within_five_percent(spark, any_data_dir):
    sql = """
        SELECT days.app_id, days.data_atualizacao,
            count(DISTINCT device_id) FILTER (e.data_atualizacao = days.data_atualizacao),
            count(DISTINCT device_id)
        FROM (SELECT DISTINCT app_id, data_atualizacao FROM app_events) AS days
        JOIN app_events AS e ON e.app_id IS NOT DISTINCT FROM days.app_id
            AND days.data_atualizacao - e.data_atualizacao BETWEEN 0 AND 6
        GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, any_data_dir)[1]}
    result = rows(events.approx_active_devices(spark, any_data_dir))
    estimated = {row[:2]: row[2:] for row in result}
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05)


def test_hll_sketch_stays_small_at_high_cardinality(spark):
    df = spark.range(1_000_000).withColumn(LOAD_DATE, F.lit("2022-01-07").cast("date"))
    sketches_df = sketches.build_hll_sketches(df, [], "id")
    assert len(sketches_df.first().sketch) < 17_000
    estimate = (
        sketches.estimate_rolling_distinct(sketches_df, [], days=7).first().in_window
    )
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_finds_all_heavy_hitters_within_error_bounds(spark, any_data_dir):
    sql = f"""
        SELECT name, cell, count(*), (SELECT count(*) FROM app_events)
        FROM app_events UNPIVOT (cell FOR name IN ({events_sql.FIELDS})) GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, any_data_dir)[1]}
    estimated = {
        row[:2]: row[2:] for row in rows(events.approx_heavy_keys(spark, any_data_dir))
    }
    assert {
        key for key, (n, total) in exact.items() if n >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        n, exact_total = exact[key]
        assert (
            total == exact_total
            and n >= 0.005 * total
            and abs(estimate - n) <= 0.005 * total
        )


def test_finds_heavy_hitter_at_threshold_among_unique_values(spark):
    n = F.col("id")
    value = (
        F.when(n % 100 == 0, "heavy")
        .when(n % 250 == 1, "light")
        .otherwise(n.cast("string"))
    )
    df = spark.range(0, 500_000, numPartitions=16).select(
        value.alias("mixed"),
        n.cast("string").alias("unique"),
        F.lit(None).cast("string").alias("absent"),
    )
    assert rows(sketches.find_heavy_hitters(df, df.columns), "heavy_value") == [
        ("heavy",)
    ]


def test_duration_quantile_rank_error_is_within_half_percent(spark, any_data_dir):
    sql = f"""
        WITH {STEPS_CTE} SELECT cluster_name, list(elapsed_s ORDER BY elapsed_s) FROM steps
        WHERE completed AND elapsed_s IS NOT NULL GROUP BY 1"""
    exact = dict(run_sql(sql, any_data_dir)[1])
    estimated = rows(steps.approx_step_durations(spark, any_data_dir))
    assert [row[0] for row in estimated] == sorted(exact)
    for cluster, n, *quantiles, max_duration in estimated:
        durations = exact[cluster]
        assert (n, max_duration) == (len(durations), durations[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(1, math.floor((q - 0.005) * n))
            high = min(n, math.ceil((q + 0.005) * n + 1))
            assert durations[low - 1] <= estimate <= durations[high - 1]


def held_out(data_dir: str, target: str) -> tuple[dict[str, list], list[tuple]]:
    """Split steps by date into training targets per job and (step_id, job, target) test rows."""
    sql = f"""
        WITH {STEPS_CTE} SELECT submitted_at < '2022-01-17', step_id, job, {target} AS y
        FROM steps WHERE y IS NOT NULL"""
    train, test = defaultdict(list), []
    for is_train, step_id, job, y in run_sql(sql, data_dir)[1]:
        if is_train:
            train[job].append(y)
        else:
            test.append((step_id, job, y))
    return train, test


def test_duration_forecast_beats_job_mean_baseline(spark, data_dir):
    seconds_sql = "epoch(ended_at - started_at)"
    target = f"CASE WHEN completed AND {seconds_sql} > 0 THEN ln({seconds_sql}) END"
    train, test = held_out(data_dir, target)
    all_train_targets = [y for values in train.values() for y in values]
    result = rows(
        steps.predict_step_duration(spark, data_dir), "step_id", "predicted_s"
    )
    predicted = dict(result)
    mae = fmean(abs(math.log(predicted[step_id]) - y) for step_id, _, y in test)
    baseline_mae = fmean(
        abs(fmean(train[job] or all_train_targets) - y) for _, job, y in test
    )
    assert mae < 0.9 * baseline_mae
    assert (
        rows(steps.predict_step_duration(spark, data_dir), "step_id", "predicted_s")
        == result
    )


def test_failure_forecast_is_comparable_to_smoothed_job_rate_baseline(spark, data_dir):
    train, test = held_out(
        data_dir, "CASE WHEN failed THEN 1 WHEN completed THEN 0 END"
    )
    base_rate = fmean(y for values in train.values() for y in values)
    predicted = dict(
        rows(steps.predict_step_failure(spark, data_dir), "step_id", "p_failure")
    )
    brier_score = fmean((predicted[step_id] - y) ** 2 for step_id, _, y in test)
    smoothed = {
        job: (sum(train[job]) + base_rate) / (len(train[job]) + 1) for _, job, _ in test
    }
    assert brier_score < 1.05 * fmean((smoothed[job] - y) ** 2 for _, job, y in test)


def test_every_held_out_step_has_valid_forecast(spark, any_data_dir):
    sql = "SELECT step_id FROM step_submissions WHERE submitted_at >= '2022-01-17'"
    test_ids = sorted(step_id for (step_id,) in run_sql(sql, any_data_dir)[1])
    durations = rows(steps.predict_step_duration(spark, any_data_dir))
    failures = rows(steps.predict_step_failure(spark, any_data_dir))
    assert [
        step_id for step_id, _, seconds in durations if 0 < seconds < math.inf
    ] == test_ids
    assert [
        step_id for step_id, _, probability in failures if 0 <= probability <= 1
    ] == test_ids


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], [None, None, None]),
        ([("a", 3.0)], [3, 3, 3]),
        ([("a", 1.0), ("a", 1.0), (None, 3.0), (None, 3.0), ("new", None)], [3, 1, 2]),
        ([("a", 0.0), ("a", 4.0), (None, 1.0), (None, 5.0)], [2.5, 2.5, 2.5]),
    ],
    ids=["nothing", "one example", "pure signal", "pure noise"],
)
def test_effects_model_fits_signal_and_shrinks_noise(
    spark, tmp_path, examples, expected
):
    effects.fit(
        create_small_df(spark, examples, "job string, y double"),
        "y",
        ["job"],
        str(tmp_path),
    )
    test_df = create_small_df(spark, [(None,), ("a",), ("new",)], "job string")
    assert [
        prediction for _, prediction in rows(effects.predict(test_df, str(tmp_path)))
    ] == expected
