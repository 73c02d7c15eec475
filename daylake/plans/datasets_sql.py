"""DuckDB SQL equivalents of the plans in :mod:`daylake.plans.datasets`."""

from daylake.plans.steps_sql import STEPS_CTE


def _manifest_cte(env: str) -> str:
    return f"""
    entries AS (
        SELECT unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS entry,
            generate_subscripts(json_keys(doc), 1) AS n
        FROM (SELECT try_cast(body AS JSON) AS doc FROM manifests WHERE env = '{env}')
    ),
    datasets AS (
        SELECT name, (entry ->> '$[0]') || '_' || name || '_trusted' AS table_name,
            entry ->> '$[2]' AS kind,
            table_name IS NOT NULL AND json_array_length(entry) >= 3 AS is_valid
        FROM entries QUALIFY n = max(n) OVER (PARTITION BY name)
    )"""


_LOADS_CTE = """
counted AS (
    SELECT *, CASE WHEN NOT is_valid THEN 0
        WHEN kind = 'Mongo'
            THEN (SELECT count(*) FROM document_versions WHERE collection_name = name)
        ELSE (SELECT count(*) FROM app_events WHERE app_id = name) END AS n_rows
    FROM datasets
),
loads AS (
    SELECT name, CASE WHEN is_valid THEN table_name END AS table_name, n_rows,
        CASE WHEN NOT is_valid THEN 'bad_entry' WHEN n_rows = 0 THEN 'no_source' ELSE 'loaded' END
            AS outcome
    FROM counted
)"""

DATASET_LOADS = f"""
WITH {_manifest_cte("prd")}, {_LOADS_CTE}
SELECT name, table_name, outcome, DATE '2022-01-08' AS data_atualizacao, n_rows FROM loads
"""

RESTARTED_LOADS = f"""
WITH {_manifest_cte("dev")}, {_LOADS_CTE}
SELECT name, table_name,
    (SELECT 1 + count(*) FROM loads WHERE name < this.name AND outcome <> 'loaded')::INT AS pass_no,
    (SELECT count(*) FROM loads WHERE name > this.name AND this.outcome <> 'loaded')::INT
        AS n_cancelled,
    outcome, n_rows
FROM loads AS this
"""

DOCUMENT_SNAPSHOTS = f"""
WITH {_manifest_cte("prd")},
standing AS (
    SELECT * FROM document_versions WHERE written_at < '2022-01-09 03:00:00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY collection_name, document_id ORDER BY written_at DESC, version_id DESC)
)
SELECT collection_name, document_id, table_name, version_id, body,
    DATE '2022-01-08' AS data_atualizacao
FROM standing JOIN datasets ON name = collection_name
WHERE is_valid AND kind = 'Mongo' AND body IS NOT NULL
"""

SNAPSHOT_SIZES = """
WITH candidates AS (
    SELECT *, (written_at - INTERVAL 3 HOURS)::DATE AS written_on, unnest(generate_series(
        greatest(written_on, DATE '2022-01-01'), DATE '2022-01-23', INTERVAL 1 DAY))::DATE
            AS data_atualizacao
    FROM document_versions
),
standing AS (
    SELECT * FROM candidates
    QUALIFY 1 = row_number() OVER (PARTITION BY collection_name, document_id, data_atualizacao
        ORDER BY written_at DESC, version_id DESC)
)
SELECT collection_name, data_atualizacao, count(*) AS n_documents,
    count(*) FILTER (written_on = data_atualizacao) AS n_written,
    sum(strlen(body))::BIGINT AS body_bytes
FROM standing WHERE body IS NOT NULL GROUP BY 1, 2
"""

DATASET_FRESHNESS = f"""
WITH {_manifest_cte("prd")}, {STEPS_CTE},
progress AS (
    SELECT name, table_name, count(run_date) AS n_steps,
        max(run_date) FILTER (completed) AS last_run_date,
        (SELECT (max(submitted_at) - INTERVAL 3 HOURS)::DATE FROM step_submissions) AS today
    FROM datasets LEFT JOIN steps ON job = table_name WHERE table_name IS NOT NULL GROUP BY 1, 2
)
SELECT name, table_name, n_steps, last_run_date, (today - last_run_date)::INT AS days_behind,
    CASE WHEN days_behind IS NULL THEN 'never' WHEN days_behind > 1 THEN 'stale' ELSE 'fresh' END
        AS verdict
FROM progress
"""
