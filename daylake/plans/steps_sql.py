"""DuckDB reference queries for :mod:`daylake.plans.steps`."""


def _seconds_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


# `endings` holds each step's first terminal poll. `steps` left-joins the submissions to it.
STEPS_CTE = rf"""
endings AS (
    SELECT *, CASE WHEN state <> 'CANCELLED' THEN {_seconds_between("started_at", "ended_at")} END
        AS elapsed_s
    FROM step_polls WHERE state IN ('COMPLETED', 'FAILED', 'CANCELLED', 'INTERRUPTED')
    QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY observed_at, poll_id) = 1
),
steps AS (
    SELECT *, regexp_replace(step_name, '_\d\d/\d\d/\d{{4}}$', '') AS job,
        CASE WHEN regexp_matches(step_name, '_\d\d/\d\d/20\d\d$')
            THEN try_strptime(right(step_name, 10), '%d/%m/%Y')::DATE END AS run_date,
        state = 'COMPLETED' AS completed, state IN ('FAILED', 'INTERRUPTED') AS failed
    FROM step_submissions LEFT JOIN endings USING (step_id)
)"""

_LAST_POLLS_CTE = """
last_polls AS (
    SELECT step_id, last(state ORDER BY observed_at, poll_id) AS last_state,
        max(observed_at) AS last_look, count(DISTINCT poll_id) AS n_polls
    FROM step_polls GROUP BY step_id
)"""

STEP_REPORT = f"""
WITH {STEPS_CTE}, {_LAST_POLLS_CTE}
SELECT step_id, run_id, step_name, step_no, count(*) OVER (PARTITION BY run_id) AS n_steps,
    coalesce(steps.state, last_state) AS state, steps.state IS NOT NULL AS is_terminal,
    CASE steps.state WHEN 'FAILED' THEN failure_details END AS failure_details, elapsed_s
FROM steps LEFT JOIN last_polls USING (step_id)
"""

RUN_OUTCOMES = f"""
WITH {STEPS_CTE}
SELECT run_id, count(*) AS n_steps, count(*) FILTER (completed) AS n_completed,
    count(*) FILTER (failed) AS n_failed, count(*) FILTER (state = 'CANCELLED') AS n_cancelled,
    count(*) FILTER (state IS NULL) AS n_open,
    CASE WHEN n_failed > 0 THEN 'failed' WHEN n_open > 0 THEN 'open'
        WHEN n_cancelled > 0 THEN 'cancelled' ELSE 'completed' END AS outcome,
    first(step_id ORDER BY step_no, step_id) FILTER (failed) AS first_failed_step,
    CASE WHEN n_open = 0 THEN {_seconds_between("min(submitted_at)", "max(observed_at)")} END AS wall_s
FROM steps GROUP BY run_id
"""

CANCELLATION_CAUSES = f"""
WITH {STEPS_CTE}
SELECT steps.step_id, steps.run_id, steps.step_name,
    cause.step_id AS cause_step_id, cause.step_name AS cause_step_name
FROM steps LEFT JOIN steps AS cause
    ON cause.run_id = steps.run_id AND cause.failed AND cause.action_on_failure = 'CANCEL_AND_WAIT'
    AND (cause.step_no, cause.step_id) < (steps.step_no, steps.step_id)
WHERE steps.state = 'CANCELLED'
QUALIFY 1 = row_number() OVER (PARTITION BY steps.step_id ORDER BY cause.step_no, cause.step_id)
"""

STUCK_STEPS = f"""
WITH {STEPS_CTE}, {_LAST_POLLS_CTE},
open_steps AS (
    SELECT *, coalesce(last_look, submitted_at) AS last_seen, greatest(
        (SELECT max(observed_at) FROM step_polls), (SELECT max(submitted_at) FROM step_submissions)
    ) AS clock
    FROM steps LEFT JOIN last_polls USING (step_id) WHERE state IS NULL
)
SELECT step_id, cluster_name, last_state, last_seen, {_seconds_between("last_seen", "clock")} AS silent_s,
    coalesce(n_polls, 0) AS n_polls
FROM open_steps WHERE last_seen + INTERVAL 1 HOUR < clock
"""

STATE_INTERVALS = f"""
WITH looks AS (
    SELECT *, row_number() OVER (PARTITION BY step_id ORDER BY observed_at, poll_id) AS n,
        row_number() OVER (PARTITION BY step_id, state ORDER BY observed_at, poll_id) AS n_in_state
    FROM (SELECT DISTINCT * FROM step_polls WHERE state IS NOT NULL)
),
spans AS (
    SELECT step_id, state, min(n) AS opened, min(observed_at) AS first_seen,
        max(observed_at) AS last_seen, count(*) AS n_polls
    FROM looks GROUP BY step_id, state, n - n_in_state
)
SELECT step_id, (row_number() OVER w)::INT AS span_no, state, first_seen, last_seen, n_polls,
    {_seconds_between("first_seen", "lead(first_seen) OVER w")} AS duration_s
FROM spans WINDOW w AS (PARTITION BY step_id ORDER BY opened)
"""

STEP_ARGUMENTS = r"""
WITH words AS (
    SELECT *, lead(word) OVER (PARTITION BY step_id ORDER BY n) AS follower
    FROM (
        SELECT step_id, unnest(args) AS word, generate_subscripts(args, 1) AS n
        FROM step_submissions
    )
    WHERE word IS NOT NULL
),
given AS (
    SELECT step_id, submitted_at, first(word ORDER BY n) FILTER (ends_with(word, '.py')) AS script,
        coalesce(last(follower ORDER BY n) FILTER (word = '--env'), 'dev') AS env,
        last(follower ORDER BY n) FILTER (word = '--arquivo_config') AS config_path,
        count(*) FILTER (word = '--env_mongo') > 0 AS uses_documents,
        last(follower ORDER BY n) FILTER (word = '--data_atualizacao') AS written
    FROM step_submissions LEFT JOIN words USING (step_id) GROUP BY 1, 2
)
SELECT step_id, script, env, config_path, uses_documents,
    CASE WHEN written IS NULL THEN submitted_at::DATE - 1
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') AND written[-4:] >= '1900'
            THEN try_strptime(written, '%d/%m/%Y')::DATE END AS run_date,
    ((submitted_at - INTERVAL 3 HOURS)::DATE - run_date)::INT AS days_back,
    CASE WHEN script IS NULL THEN 'no_script' WHEN env NOT IN ('dev', 'hlg', 'prd') THEN 'bad_env'
        WHEN run_date IS NULL THEN 'bad_date' WHEN config_path IS NULL THEN 'no_config'
    END AS problem
FROM given
"""

JOB_RELIABILITY = f"""
WITH {STEPS_CTE},
decided AS (
    SELECT job, failed,
        row_number() OVER (PARTITION BY job ORDER BY submitted_at, step_id)
            - row_number() OVER (PARTITION BY job, failed ORDER BY submitted_at, step_id) AS streak
    FROM steps WHERE completed OR failed
),
streaks AS (SELECT job, count(*) AS n FROM decided WHERE failed GROUP BY job, streak)
SELECT job, count(*) AS n_steps, count(*) FILTER (completed) AS n_completed,
    count(*) FILTER (failed) AS n_failed,
    n_failed / nullif(n_completed + n_failed, 0) AS failure_rate,
    (SELECT coalesce(max(n), 0) FROM streaks WHERE streaks.job = steps.job) AS longest_streak,
    median(elapsed_s::DOUBLE) FILTER (completed) AS median_elapsed_s
FROM steps GROUP BY job
"""

RERUN_PLAN = f"""
WITH {STEPS_CTE},
calendar AS (
    SELECT job, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE
        AS run_date
    FROM steps GROUP BY job
)
SELECT job, run_date,
    CASE WHEN count(step_id) = 0 THEN 'NEVER_SUBMITTED'
        ELSE coalesce(last(state ORDER BY submitted_at, step_id), 'UNFINISHED') END AS reason,
    count(step_id) AS n_attempts, last(step_id ORDER BY submitted_at, step_id) AS last_step_id
FROM calendar LEFT JOIN steps USING (job, run_date)
GROUP BY job, run_date HAVING count(*) FILTER (completed) = 0
"""

FAILURE_SIGNATURES = rf"""
WITH {STEPS_CTE}
SELECT coalesce(nullif(regexp_replace(
        trim(regexp_split_to_array(failure_details, '[\r\n]')[1], ' '), '\d+', '#', 'g'), ''),
        '(none)') AS signature,
    count(*) AS n_steps, count(DISTINCT job) AS n_jobs,
    min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM steps WHERE state = 'FAILED' GROUP BY 1
"""

CLUSTER_CONCURRENCY = f"""
WITH {STEPS_CTE},
ran AS (SELECT * FROM steps WHERE started_at < ended_at),
starts AS (
    SELECT *, (
        SELECT count(*) FROM ran AS other
        WHERE other.cluster_name = ran.cluster_name
            AND other.started_at <= ran.started_at AND ran.started_at < other.ended_at) AS running
    FROM ran
)
SELECT cluster_name, started_at::DATE AS start_day, count(*) AS n_started,
    max(running) AS peak_running, first(started_at ORDER BY running DESC, started_at) AS peak_at,
    max({_seconds_between("submitted_at", "started_at")}) AS max_wait_s
FROM starts GROUP BY 1, 2
"""
