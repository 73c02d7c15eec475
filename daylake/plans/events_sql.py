"""DuckDB SQL equivalents of the plans in :mod:`daylake.plans.events`."""

from daylake.schemas import EVENT_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)
_FIELDS_ID_FIRST = [
    "event_id",
    *(field for field in EVENT_FIELDS if field != "event_id"),
]

# Adds the typed columns `event_ts`, `business_date`, `cents` and `flag` to the raw events.
TYPED_EVENTS_CTE = r"""
typed AS (
    SELECT *,
        CASE WHEN event_time >= '1970' AND regexp_full_match(
                event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS event_ts,
        (event_ts - INTERVAL 3 HOURS)::DATE AS business_date,
        CASE WHEN regexp_full_match(revenue, '-?\d{1,9}(\.\d{1,2})?')
            THEN (try_cast(revenue AS DECIMAL(18, 2)) * 100)::BIGINT END AS cents,
        CASE lower(trim(is_lat, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM app_events
)"""

EVENTS_WITH_LOAD_DATE = (
    f"SELECT {FIELDS}, DATE '2022-01-07' AS data_atualizacao FROM app_events"
)

ALL_EVENTS = f"SELECT {FIELDS}, data_atualizacao FROM app_events"

EVENT_PREVIEW = f"{ALL_EVENTS} ORDER BY data_atualizacao DESC, {', '.join(_FIELDS_ID_FIRST)} LIMIT 20"

BUSINESS_DATES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT event_id, event_time, business_date, strftime(business_date, '%d/%m/%Y') AS run_date,
    timezone('America/Sao_Paulo', timezone('UTC', event_ts))::DATE AS zone_date
FROM typed
"""

DEDUPLICATED_EVENTS = f"""
SELECT {FIELDS}, data_atualizacao,
    count(*) OVER copies AS n_copies, max(data_atualizacao) OVER copies AS last_loaded
FROM app_events WHERE event_id IS NOT NULL
WINDOW copies AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY data_atualizacao, {FIELDS}) = 1
UNION ALL
SELECT {FIELDS}, data_atualizacao, 1, data_atualizacao FROM app_events WHERE event_id IS NULL
"""

TYPED_VALUES = f"""
WITH {TYPED_EVENTS_CTE}
SELECT event_id, data_atualizacao, flag AS is_lat, event_ts, cents AS revenue_cents,
    nullif(concat_ws(',',
        CASE WHEN typed.is_lat IS NOT NULL AND flag IS NULL THEN 'is_lat' END,
        CASE WHEN event_time IS NOT NULL AND event_ts IS NULL THEN 'event_time' END,
        CASE WHEN revenue IS NOT NULL AND cents IS NULL THEN 'revenue' END), '') AS problems
FROM typed
"""

ROWS_PER_BUSINESS_DATE = f"""
WITH {TYPED_EVENTS_CTE}
SELECT business_date, count(*) AS n_rows, count(DISTINCT data_atualizacao) AS n_load_dates,
    min(data_atualizacao) AS first_loaded, max(data_atualizacao) AS last_loaded
FROM typed GROUP BY business_date
"""

DAILY_SUMMARY = f"""
WITH {TYPED_EVENTS_CTE}
SELECT data_atualizacao, event_name, count(*) AS n_events,
    count(DISTINCT device_id) AS n_devices, count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
    count(*) FILTER (revenue IS NOT NULL AND cents IS NULL) AS n_bad_revenue
FROM typed GROUP BY data_atualizacao, event_name
"""

LIMITED_TRACKING_SHARE = f"""
WITH {TYPED_EVENTS_CTE}
SELECT data_atualizacao, app_id, lower(platform) AS platform,
    count(*) FILTER (flag) AS n_true, count(*) FILTER (NOT flag) AS n_false,
    count(*) FILTER (flag IS NULL) AS n_unknown, avg(flag::INT) AS lat_share
FROM typed GROUP BY 1, 2, 3
"""

LATE_EVENT_REPORT = f"""
WITH {TYPED_EVENTS_CTE},
lags AS (SELECT data_atualizacao, (data_atualizacao - business_date)::INT AS lag_days FROM typed),
ranked AS (
    SELECT *, cume_dist() OVER (
        PARTITION BY data_atualizacao, lag_days IS NULL ORDER BY lag_days) AS reached
    FROM lags
)
SELECT data_atualizacao, lag_days, count(*) AS n_events,
    max(reached) FILTER (lag_days IS NOT NULL) AS cumulative_share
FROM ranked GROUP BY 1, 2
"""

COLUMN_PROFILES = f"""
WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY data_atualizacao, column_name, cell) AS n_alike
    FROM app_events UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({FIELDS}))
)
SELECT data_atualizacao, column_name, count(*) AS n_rows,
    count(*) FILTER (cell IS NULL) AS n_null, count(*) FILTER (trim(cell, ' ') = '') AS n_blank,
    count(DISTINCT cell) AS n_distinct, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n_alike DESC, cell) AS top_value, max(n_alike) AS top_count
FROM cells GROUP BY 1, 2
"""

_ROW_TEXT = " || ".join(
    f"coalesce(strlen({name}) || ':' || {name}, '-')" for name in _FIELDS_ID_FIRST
)

PARTITION_CHECKSUMS = f"""
SELECT data_atualizacao, count(*) AS n_rows,
    (sum(('0x' || sha256({_ROW_TEXT})[1:15])::BIGINT) % (1::HUGEINT << 60))::BIGINT AS checksum
FROM app_events GROUP BY 1
"""

VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT app_id, unnest(generate_series(
        min(data_atualizacao), (SELECT max(data_atualizacao) FROM app_events), INTERVAL 1 DAY
    ))::DATE AS data_atualizacao
    FROM app_events WHERE app_id IS NOT NULL GROUP BY app_id
),
volumes AS (
    SELECT app_id, data_atualizacao, count(e.app_id) AS n_rows
    FROM calendar LEFT JOIN app_events AS e USING (app_id, data_atualizacao) GROUP BY 1, 2
),
judged AS (
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN median(n_rows) OVER w END::BIGINT AS baseline
    FROM volumes WINDOW w AS (
        PARTITION BY app_id ORDER BY data_atualizacao ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN baseline IS NULL THEN 'no_baseline'
    WHEN n_rows < baseline / 2 THEN 'low' WHEN n_rows > baseline * 2 THEN 'high'
    ELSE 'ok' END AS verdict
FROM judged
"""
