"""DuckDB reference queries for :mod:`daylake.plans.invoices`.

DuckDB cannot stop parsing after the first JSON value, so these queries fall back to the first line
when the full body is not valid JSON. Unit tests cover other kinds of trailing text.
"""


def parse_object_array(array_expr: str) -> str:
    """Build SQL that converts a JSON array to a list, or null unless all elements are objects."""
    return f"""CASE WHEN json_type({array_expr}) = 'ARRAY'
            AND len(list_filter(json_type({array_expr}, '$[*]'), lambda t: t <> 'OBJECT')) = 0
        THEN json_extract({array_expr}, '$[*]') END"""


def with_invoices(files_table: str) -> str:
    """Build SQL that parses each file body into an ``invoices`` list, or null if malformed."""
    return rf"""
    SELECT *, CASE WHEN regexp_full_match(unmarked, '\s*') THEN []::JSON[]
        WHEN json_type(doc) = 'OBJECT' THEN [doc] ELSE {parse_object_array("doc")} END AS invoices
    FROM (
        SELECT *, regexp_replace(body, '^\x{{FEFF}}', '') AS unmarked, coalesce(
            try_cast(unmarked AS JSON), try_cast(regexp_extract(unmarked, '\S[^\r\n]*') AS JSON)
        ) AS doc
        FROM {files_table}
    )"""


def extract_cents(record: str, field: str) -> str:
    """Build SQL that extracts a JSON field as cents, or null if it is not a valid amount."""
    text_expr = f"json_extract_string({record}, '$.{field}')"
    type_expr = f"json_type({record}, '$.{field}')"
    return rf"""CASE WHEN
            ({type_expr} = 'VARCHAR' AND regexp_full_match({text_expr}, '-?\d{{1,9}}(\.\d{{1,2}})?'))
            OR ({type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(try_cast({text_expr} AS DOUBLE)) < 1e9)
        THEN round(try_cast({text_expr} AS DECIMAL(30, 15)) * 100)::BIGINT END"""


def _array_length(field: str) -> str:
    return f"""CASE WHEN json_type(invoice, '$.{field}') = 'ARRAY'
        THEN json_array_length(invoice, '$.{field}')::INT END"""


# `deliveries` has one row per file and `delivered` has one row per invoice in each file. `loaded`
# filters `delivered` to the latest files.
DELIVERIES_CTE = f"""
deliveries AS (
    SELECT *, extract_day AS data_atualizacao, lag(file_id) OVER slot AS previous_file_id,
        lead(file_id) OVER slot IS NULL AS is_latest
    FROM ({with_invoices("invoice_files")})
    WINDOW slot AS (PARTITION BY store, extract_day ORDER BY landed_at, file_id)
),
delivered AS (
    SELECT *, invoice ->> 'invoice_id' AS invoice_id, invoice ->> 'status' AS status,
        {extract_cents("invoice", "total")} AS total_cents, {_array_length("items")} AS n_items
    FROM (
        SELECT file_id, store, data_atualizacao, landed_at, is_latest,
            unnest(invoices) AS invoice, generate_subscripts(invoices, 1) AS record_no
        FROM deliveries
    )
),
loaded AS (SELECT * FROM delivered WHERE is_latest)"""

SCANNED_RECORDS = f"""
WITH {DELIVERIES_CTE}
SELECT file_id, false AS is_corrupt, invoice_id, invoice ->> 'access_key' AS access_key,
    invoice ->> 'issued_at' AS issued_at, invoice ->> '$.customer.tier' AS customer_tier,
    n_items, {_array_length("data")} AS n_wrapped
FROM delivered
UNION ALL
SELECT file_id, true, NULL, NULL, NULL, NULL, NULL, NULL FROM deliveries WHERE invoices IS NULL
"""

LOADED_INVOICES = f"""
WITH {DELIVERIES_CTE}
SELECT data_atualizacao, invoice_id, status, invoice ->> '$.customer.id' AS customer_id,
    total_cents, n_items
FROM loaded
"""

DRIFTED_FIELDS = f"""
WITH {DELIVERIES_CTE}
SELECT data_atualizacao, invoice_id, invoice ->> 'channel' AS channel,
    invoice ->> 'coupon' AS coupon, {extract_cents("invoice", "discount")} AS discount_cents, total_cents
FROM loaded
"""

BACKFILLED_DAYS = f"""
WITH {DELIVERIES_CTE},
wanted AS (
    SELECT unnest(generate_series(DATE '2022-01-01', max(extract_day), INTERVAL 1 DAY))::DATE
        AS data_atualizacao
    FROM invoice_files
)
SELECT data_atualizacao, CASE WHEN data_atualizacao <= '2022-01-08' THEN 1 ELSE 2 END AS pass_no,
    count(file_id) AS n_files, count(file_id) - count(invoices) AS n_malformed,
    coalesce(sum(len(invoices)), 0)::BIGINT AS n_rows
FROM wanted LEFT JOIN (FROM deliveries WHERE is_latest) USING (data_atualizacao) GROUP BY 1
"""

GUARDED_RELOAD_OUTCOMES = f"""
WITH {DELIVERIES_CTE},
days AS (
    SELECT data_atualizacao, count(*) FILTER (is_latest AND invoices IS NULL) AS n_malformed,
        coalesce(sum(len(invoices)) FILTER (previous_file_id IS NULL), 0)::BIGINT AS n_before,
        coalesce(sum(len(invoices)) FILTER (is_latest), 0)::BIGINT AS n_offered
    FROM deliveries GROUP BY 1
)
SELECT data_atualizacao,
    CASE WHEN n_malformed > 0 THEN 'rejected' WHEN n_offered = 0 THEN 'kept_empty'
        ELSE 'replaced' END AS outcome,
    n_malformed, n_before, CASE outcome WHEN 'replaced' THEN n_offered ELSE n_before END AS n_rows
FROM days
"""

CURRENT_INVOICES = f"""
WITH {DELIVERIES_CTE}
SELECT invoice_id, store, status, total_cents,
    min(data_atualizacao) OVER (PARTITION BY invoice_id) AS first_day, data_atualizacao AS last_day
FROM loaded WHERE invoice_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY invoice_id
    ORDER BY data_atualizacao DESC, landed_at DESC, file_id DESC, record_no DESC)
"""

_SHAPES_CTE = rf"""
{DELIVERIES_CTE},
readings AS (
    SELECT file_id, data_atualizacao, is_latest, body, try_cast(body AS JSON) AS whole,
        list_transform(regexp_extract_all(body, '\S[^\r\n]*'), lambda l: try_cast(l AS JSON))
            AS lines
    FROM deliveries
),
contents AS (
    SELECT *, {parse_object_array("whole")} AS elements, {parse_object_array("(whole -> 'data')")} AS wrapped,
        len(list_filter(lines, lambda l: json_type(l) = 'OBJECT')) AS n_objects
    FROM readings
),
shapes AS (
    SELECT file_id, data_atualizacao, is_latest,
        CASE WHEN len(lines) = 0 THEN 'blank' WHEN len(elements) = 0 THEN 'empty'
            WHEN elements IS NOT NULL THEN 'array' WHEN wrapped IS NOT NULL THEN 'envelope'
            WHEN json_type(whole) = 'OBJECT' THEN 'object'
            WHEN n_objects >= 2 AND n_objects = len(lines) THEN 'json_lines'
            ELSE 'malformed' END AS shape,
        CASE shape WHEN 'array' THEN elements WHEN 'envelope' THEN wrapped
            WHEN 'object' THEN [whole] WHEN 'json_lines' THEN lines ELSE [] END AS records
    FROM contents
)"""

FILE_SHAPES = f"""
WITH {_SHAPES_CTE}
SELECT file_id, shape, len(records) AS n_records,
    CASE shape WHEN 'envelope' THEN n_records WHEN 'json_lines' THEN n_records - 1 ELSE 0 END
        AS n_lost,
    len(list_filter(records, lambda r: (r ->> 'invoice_id') IS NULL)) AS n_without_id
FROM shapes
"""

RECOVERED_INVOICES = f"""
WITH {_SHAPES_CTE}
SELECT file_id, record_no::INT AS record_no, shape, data_atualizacao,
    invoice ->> 'invoice_id' AS invoice_id, {extract_cents("invoice", "total")} AS total_cents
FROM (
    SELECT *, unnest(records) AS invoice, generate_subscripts(records, 1) AS record_no FROM shapes
)
WHERE is_latest AND (shape = 'envelope' OR (shape = 'json_lines' AND record_no > 1))
"""

SCHEMA_DRIFT = rf"""
WITH {DELIVERIES_CTE},
members AS (
    SELECT data_atualizacao, unnest(json_keys(invoice)) AS field_name,
        unnest(json_extract(invoice, '$.*')) AS member
    FROM loaded
),
types AS (
    SELECT data_atualizacao, field_name,
        CASE WHEN bool_and(regexp_full_match(written, '-?\d+')) THEN
                CASE WHEN count(try_cast(written AS BIGINT)) = count(written) THEN 'long'
                    ELSE 'decimal' END
            WHEN bool_and(regexp_matches(written, '^-?\d')) THEN 'double'
            WHEN bool_and(written IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(written[1] = '{{') THEN 'struct'
            WHEN bool_and(written[1] = '[') THEN 'array' ELSE 'string' END AS field_type
    FROM (SELECT *, nullif(member::VARCHAR, 'null') AS written FROM members) GROUP BY 1, 2
),
previous AS (
    SELECT field_name, field_type AS previous_type,
        (SELECT min(data_atualizacao) FROM loaded WHERE data_atualizacao > types.data_atualizacao)
            AS data_atualizacao
    FROM types
)
SELECT data_atualizacao, field_name, field_type, previous_type,
    CASE WHEN previous_type IS NULL THEN 'added' WHEN field_type IS NULL THEN 'removed'
        WHEN field_type = previous_type THEN 'same' ELSE 'retyped' END AS change
FROM types FULL JOIN previous USING (data_atualizacao, field_name)
WHERE data_atualizacao IS NOT NULL
"""

REDELIVERY_CHANGES = f"""
WITH {DELIVERIES_CTE},
kept AS (
    SELECT file_id, invoice_id, status, total_cents, n_items FROM delivered
    INTERSECT ALL
    SELECT later.file_id, invoice_id, status, total_cents, n_items
    FROM deliveries AS later JOIN delivered ON delivered.file_id = later.previous_file_id
),
counts AS (SELECT file_id, count(*) AS n FROM kept GROUP BY 1)
SELECT later.file_id, later.previous_file_id, coalesce(n, 0) AS n_kept,
    coalesce(len(later.invoices), 0) - n_kept AS n_added,
    coalesce(len(earlier.invoices), 0) - n_kept AS n_removed,
    later.body = earlier.body AS same_bytes
FROM deliveries AS later
JOIN deliveries AS earlier ON earlier.file_id = later.previous_file_id
LEFT JOIN counts ON counts.file_id = later.file_id
"""

CONTROL_TOTALS = f"""
WITH {DELIVERIES_CTE}
SELECT data_atualizacao, store, count(invoice) AS n_invoices,
    count(DISTINCT invoice_id) AS n_distinct, coalesce(sum(n_items), 0)::BIGINT AS n_items,
    coalesce(sum(total_cents), 0)::BIGINT AS total_cents,
    count(invoice) - count(total_cents) AS n_without_total
FROM (SELECT DISTINCT data_atualizacao, store FROM deliveries)
LEFT JOIN loaded USING (data_atualizacao, store) GROUP BY 1, 2
"""

INVOICE_ITEMS = f"""
WITH {DELIVERIES_CTE},
positions AS (
    SELECT *, unnest(CASE WHEN n_items > 0 THEN range(n_items) ELSE [NULL] END) AS n FROM loaded
),
items AS (SELECT *, json_extract(invoice, '$.items[' || n || ']') AS item FROM positions)
SELECT data_atualizacao, store, invoice_id, (n + 1)::INT AS item_no, item ->> 'sku' AS sku,
    item ->> 'description' AS description,
    CASE WHEN json_type(item, '$.qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(item ->> 'qty' AS DOUBLE) END AS qty,
    {extract_cents("item", "price")} AS price_cents
FROM items
"""
