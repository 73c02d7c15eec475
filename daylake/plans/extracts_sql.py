"""DuckDB SQL equivalents of the plans in :mod:`daylake.plans.extracts`."""

from daylake.plans.event_files_sql import split_lines, split_fields
from daylake.plans.invoices_sql import with_invoices

# `responses` adds decoded `text` and `cleaned` columns; `answers` keeps successful first attempts.
_RESPONSES_CTE = """
responses AS (
    SELECT *, try(decode(body)) AS text, replace(text, 'b''A', 'A') || chr(10) AS cleaned
    FROM api_responses
),
answers AS (
    SELECT * FROM responses WHERE attempt = 1 AND http_status // 100 = 2 AND body IS NOT NULL
)"""


def _render_template(template_expr: str) -> str:
    return f"""replace(replace(replace(replace({template_expr}, '{{env}}', place),
        '{{day}}', strftime(start_date, '%Y%m%d')), '{{start}}', start_date::VARCHAR),
        '{{end}}', end_date::VARCHAR)"""


_PLANS_CTE = rf"""
dated AS (
    SELECT *, coalesce(env, 'dev') AS place,
        CASE WHEN run_date IS NULL THEN submitted_at::DATE - 1
            WHEN regexp_full_match(run_date, '\d\d?/\d\d?/\d{{4}}') AND run_date[-4:] >= '1900'
                THEN try_strptime(run_date, '%d/%m/%Y')::DATE END - 1 AS start_date,
        start_date + (feed_format = 'json')::INT AS end_date
    FROM extract_runs
),
filled AS (
    SELECT extract_id, submitted_at, feed_format, place AS env, start_date, end_date,
        {_render_template("path_template")} AS path, {_render_template("table_template")} AS table_path,
        split_part(table_path, '/', 3) AS bucket, {_render_template("url_template")} AS url,
        CASE WHEN place NOT IN ('dev', 'hlg', 'prd') THEN 'bad_env'
            WHEN start_date IS NULL THEN 'bad_date'
            WHEN path IS NULL OR url IS NULL OR coalesce(bucket, '') = '' THEN 'bad_template'
        END AS error
    FROM dated
),
plans AS (SELECT * EXCLUDE (error) FROM filled WHERE error IS NULL)"""

# Adds each request's `error` and, for successful requests, the `cleaned` text to write.
PROCESSED_REQUESTS_CTE = f"""
{_RESPONSES_CTE},
served AS (
    SELECT extract_requests.*,
        CASE WHEN NOT coalesce(bucket <> '' AND file_path <> '' AND api_url <> '', false)
                THEN 'bad_request'
            WHEN NOT regexp_matches(api_url, '^https?://') THEN 'bad_url'
            WHEN url IS NULL THEN 'fetch_failed' WHEN text IS NULL THEN 'bad_utf8' END AS error,
        CASE WHEN error IS NULL THEN answers.cleaned END AS cleaned
    FROM extract_requests LEFT JOIN answers ON url = api_url
)"""

EXTRACT_PLANS = f"""
WITH {_PLANS_CTE}
SELECT extract_id, env, start_date, end_date, path, table_path, bucket, url,
    CASE WHEN error IS NULL THEN json_object('start_date', start_date, 'end_date', end_date,
        'path', path, 'url', url, 'bucket', bucket)::VARCHAR END AS payload,
    error
FROM (SELECT extract_id, error FROM filled) LEFT JOIN plans USING (extract_id)
"""

REQUEST_DECISIONS = """
WITH requests AS (
    SELECT *, file_path AS object_key,
        coalesce(bucket <> '' AND file_path <> '' AND api_url <> '', false) AS is_valid,
        row_number() OVER (
            PARTITION BY bucket, file_path, is_valid ORDER BY requested_at, request_id) AS turn
    FROM extract_requests
)
SELECT request_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN content IS NOT NULL THEN 'exists'
        WHEN turn > 1 THEN 'duplicate' ELSE 'pending' END AS decision,
    CASE WHEN is_valid THEN octet_length(content) END AS existing_bytes
FROM requests LEFT JOIN lake_objects USING (bucket, object_key)
"""

FETCHED_BODIES = """
WITH calls AS (
    SELECT request_id, http_status, body,
        CASE WHEN NOT coalesce(regexp_matches(api_url, '^https?://'), false) THEN 'bad_url'
            WHEN http_status IS NULL THEN 'no_answer' WHEN http_status // 100 <> 2 THEN 'http_error'
            WHEN body IS NULL THEN 'no_body' END AS error
    FROM extract_requests LEFT JOIN api_responses
        ON url = api_url AND attempt = 1 AND regexp_matches(url, '^https?://')
)
SELECT request_id, http_status, CASE WHEN error IS NULL THEN body END AS content, error FROM calls
"""

CLEANED_BODIES = f"""
WITH {_RESPONSES_CTE}
SELECT url, attempt, encode(cleaned) AS content,
    CASE WHEN body IS NULL THEN 'no_body' WHEN text IS NULL THEN 'bad_utf8' END AS error
FROM responses
"""

REQUEST_RECEIPTS = f"""
WITH {PROCESSED_REQUESTS_CTE}
SELECT request_id, error, strlen(cleaned) AS n_bytes, sha256(cleaned) AS sha256,
    error IS NULL AND 1 = row_number() OVER (PARTITION BY bucket, file_path, error
        ORDER BY requested_at DESC, request_id DESC) AS is_current
FROM served
"""

RETRY_OUTCOMES = """
WITH tries AS (
    SELECT url, unnest([1, 2, 3, 4, 5]) AS attempt
    FROM (SELECT DISTINCT api_url AS url FROM extract_requests)
    WHERE regexp_matches(url, '^https?://')
),
calls AS (
    SELECT *, sum(coalesce(latency_ms, 0)) OVER (PARTITION BY url ORDER BY attempt) AS waited,
        CASE WHEN http_status // 100 = 2 AND body IS NOT NULL THEN 'fetched'
            WHEN http_status // 100 = 4 AND http_status <> 429 THEN 'refused'
            WHEN attempt = 5 THEN 'exhausted' END AS outcome
    FROM tries LEFT JOIN api_responses USING (url, attempt)
)
SELECT url AS api_url, outcome, attempt AS n_calls, http_status AS last_status,
    waited::BIGINT AS total_latency_ms, CASE outcome WHEN 'fetched' THEN sha256(body) END AS sha256
FROM calls WHERE outcome IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1
"""

CALLS_PER_ACCOUNT = """
WITH calls AS (
    SELECT *, string_split(string_split(url, '?')[1], '/') AS segments,
        http_status // 100 = 2 AS is_ok
    FROM api_responses
)
SELECT nullif(lower(segments[3]), '') AS host, nullif(segments[4], '') AS account,
    count(*) AS n_calls, count(DISTINCT url) AS n_urls, count(*) FILTER (is_ok) AS n_ok,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(*) FILTER (http_status IS NULL) AS n_timeouts,
    n_calls - n_ok - n_throttled - n_timeouts AS n_errors,
    n_urls - count(DISTINCT url) FILTER (is_ok) AS n_never_ok,
    coalesce(sum(octet_length(body)) FILTER (is_ok), 0)::BIGINT AS ok_bytes,
    avg(latency_ms) AS mean_latency_ms
FROM calls GROUP BY 1, 2
"""

JSON_RUN_OUTCOMES = f"""
WITH {_RESPONSES_CTE}, {_PLANS_CTE},
fetched AS (
    SELECT plans.*, text AS body FROM plans LEFT JOIN answers USING (url) WHERE feed_format = 'json'
),
runs AS ({with_invoices("fetched")}),
partitions AS (
    SELECT table_path, start_date, last(len(invoices) ORDER BY submitted_at, extract_id) AS n_rows
    FROM runs WHERE len(invoices) > 0 GROUP BY 1, 2
)
SELECT extract_id,
    CASE WHEN table_path IS NULL THEN 'invalid' WHEN body IS NULL THEN 'failed'
        WHEN invoices IS NULL THEN 'malformed' WHEN len(invoices) = 0 THEN 'empty'
        ELSE 'loaded' END AS outcome,
    table_path, start_date AS data_atualizacao,
    CASE WHEN outcome <> 'invalid' THEN coalesce(n_rows, 0) END AS n_rows
FROM (SELECT extract_id FROM extract_runs WHERE feed_format = 'json')
LEFT JOIN runs USING (extract_id) LEFT JOIN partitions USING (table_path, start_date)
"""

CSV_RUN_OUTCOMES = f"""
WITH {_RESPONSES_CTE}, {_PLANS_CTE},
runs AS (
    SELECT plans.*, cleaned,
        CASE WHEN object_key IS NOT NULL OR count(cleaned) OVER earlier > 0 THEN 'exists'
            WHEN cleaned IS NULL THEN 'failed' ELSE 'loaded' END AS outcome
    FROM plans LEFT JOIN answers USING (url)
    LEFT JOIN lake_objects ON lake_objects.bucket = plans.bucket AND object_key = path
    WHERE feed_format = 'csv'
    WINDOW earlier AS (PARTITION BY plans.bucket, path ORDER BY submitted_at, extract_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
records AS (
    SELECT table_path, start_date, submitted_at, extract_id,
        unnest({split_lines("cleaned")}[2:]) AS record
    FROM runs WHERE outcome = 'loaded'
),
partitions AS (
    SELECT table_path, start_date, count(*) AS n_rows,
        count(*) FILTER ({split_fields("record")}[1] = 'true') AS n_lat
    FROM records GROUP BY table_path, start_date, submitted_at, extract_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_path, start_date ORDER BY submitted_at DESC, extract_id DESC)
)
SELECT extract_id, coalesce(outcome, 'invalid') AS outcome, table_path,
    start_date AS data_atualizacao,
    CASE WHEN runs.outcome IS NOT NULL THEN coalesce(n_rows, 0) END AS n_rows,
    CASE WHEN runs.outcome IS NOT NULL THEN coalesce(n_lat, 0) END AS n_lat,
    CASE outcome WHEN 'loaded' THEN sha256(cleaned) END AS sha256
FROM (SELECT extract_id FROM extract_runs WHERE feed_format = 'csv')
LEFT JOIN runs USING (extract_id) LEFT JOIN partitions USING (table_path, start_date)
"""
