"""DuckDB batch reference queries for the final results of :mod:`daylake.plans.streams`."""

from daylake.plans.event_files_sql import ALL_RECORDS
from daylake.plans.events_sql import TYPED_EVENTS_CTE
from daylake.plans.extracts_sql import PROCESSED_REQUESTS_CTE
from daylake.plans.invoices_sql import DELIVERIES_CTE
from daylake.plans.steps_sql import STEPS_CTE

APPENDED_EVENTS = ALL_RECORDS

CURRENT_DELIVERIES = f"""
WITH {DELIVERIES_CTE}
SELECT store, data_atualizacao, file_id, count(*) AS n_rows,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents
FROM delivered GROUP BY store, data_atualizacao, landed_at, file_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY store, data_atualizacao ORDER BY landed_at DESC, file_id DESC)
"""

COMPLETED_STEPS = f"""
WITH {STEPS_CTE}
SELECT step_id, state, observed_at,
    CASE state WHEN 'FAILED' THEN failure_details END AS failure_details, elapsed_s
FROM endings
"""

COMPLETED_RUNS = f"""
WITH {STEPS_CTE}
SELECT run_id, count(*) AS n_steps, bool_and(completed) AS succeeded,
    min(submitted_at) AS submitted_at, max(observed_at) AS finished_at
FROM steps GROUP BY run_id HAVING count(state) = count(*)
"""

LANDED_TARGETS = f"""
WITH {PROCESSED_REQUESTS_CTE}
SELECT bucket, file_path, request_id, strlen(cleaned) AS n_bytes, sha256(cleaned) AS sha256
FROM served ANTI JOIN lake_objects ON lake_objects.bucket = served.bucket AND object_key = file_path
WHERE error IS NULL
QUALIFY 1 = row_number() OVER (PARTITION BY bucket, file_path ORDER BY requested_at, request_id)
"""

CURRENT_DOCUMENTS = """
SELECT collection_name, document_id, version_id, written_at, body FROM document_versions
QUALIFY body IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY collection_name, document_id ORDER BY written_at DESC, version_id DESC)
"""

BUSINESS_DAY_TOTALS = f"""
WITH {TYPED_EVENTS_CTE}
SELECT business_date, app_id, count(*) AS n_events, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM (SELECT DISTINCT event_id, event_time, app_id, revenue, business_date, cents FROM typed)
WHERE event_id IS NOT NULL AND business_date IS NOT NULL GROUP BY 1, 2
"""
