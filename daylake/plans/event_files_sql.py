"""DuckDB SQL equivalents of the plans in :mod:`daylake.plans.event_files`."""

from daylake.plans.events_sql import ALL_EVENTS, FIELDS
from daylake.schemas import EVENT_FIELDS

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_CLOSED_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?'


def _strip_bom(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '^\x{{FEFF}}', '')"


def split_lines(text_expr: str) -> str:
    """Return a SQL expression that splits file content into a list of non-blank lines."""
    return rf"""list_filter(
        regexp_split_to_array({_strip_bom(text_expr)}, '[\r\n]'),
        lambda line: trim(line, ' ' || chr(9)) <> '')"""


def split_fields(record_expr: str) -> str:
    """Return a SQL expression that splits a CSV record into fields and unquotes them."""
    return f"""list_transform(
        regexp_extract_all(',' || {record_expr}, ',({_FIELD_PATTERN})', 1),
        lambda field: CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END)"""


def _parse_header(header_expr: str) -> str:
    return f"list_transform({split_fields(_strip_bom(header_expr))}, lambda name: lower(trim(name, ' ')))"


_COLUMNS_BY_POSITION = ", ".join(
    f"nullif(cells[{n}], '') AS {name}" for n, name in enumerate(EVENT_FIELDS, start=1)
)
_COLUMNS_BY_NAME = ", ".join(
    f"nullif(cells[list_position(names, '{name}')], '') AS {name}"
    for name in EVENT_FIELDS
)


def _records_cte(lines_expr: str) -> str:
    return f"""
    split AS (SELECT file_id, extract_day, {lines_expr} AS lines FROM event_files),
    lines AS (SELECT file_id, extract_day, lines[1] AS head, unnest(lines[2:]) AS line FROM split),
    parsed AS (SELECT *, {split_fields("line")} AS cells FROM lines),
    records AS (SELECT file_id, {_COLUMNS_BY_POSITION}, extract_day AS data_atualizacao FROM parsed)"""


_RECORDS_CTE = _records_cte(split_lines("body"))

# The daily load skips control-character-only lines and reads a trailing opening quote as a literal.
_DAILY_RECORDS_CTE = _records_cte(
    rf"""list_transform(
    list_filter({split_lines("body")}, lambda line: regexp_matches(line, '[^\x00-\x20]')),
    lambda line: line
        || repeat('"', 3 * regexp_full_match(line, '(?:{_CLOSED_FIELD_PATTERN},)*"')::INT))"""
)

FIRST_FIELDS = f"WITH {_RECORDS_CTE} SELECT file_id, is_lat FROM records"

ALL_RECORDS = f"WITH {_RECORDS_CTE} SELECT {FIELDS}, data_atualizacao FROM records"

LOADED_EVENTS = (
    f"WITH {_DAILY_RECORDS_CTE} SELECT {FIELDS}, data_atualizacao FROM records"
)

EVENTS_AFTER_RELOAD = f"""
WITH {_RECORDS_CTE},
fresh AS (SELECT {FIELDS}, data_atualizacao FROM records WHERE data_atualizacao = '2022-01-07')
{ALL_EVENTS} WHERE data_atualizacao NOT IN (SELECT data_atualizacao FROM fresh)
UNION ALL SELECT * FROM fresh
"""

BACKFILLED_DAYS = f"""
WITH {_RECORDS_CTE},
wanted AS (
    SELECT unnest(generate_series(DATE '2022-01-01', max(extract_day), INTERVAL 1 DAY))::DATE
        AS data_atualizacao
    FROM event_files
),
loaded AS (
    SELECT data_atualizacao, count(file_id) AS n
    FROM wanted LEFT JOIN records USING (data_atualizacao) GROUP BY 1
),
earlier AS (SELECT data_atualizacao, count(*) AS n FROM app_events GROUP BY 1)
SELECT data_atualizacao, coalesce(earlier.n, 0) AS n_before, coalesce(loaded.n, 0) AS n_loaded,
    CASE WHEN n_loaded > 0 THEN n_loaded ELSE n_before END AS n_rows
FROM earlier FULL JOIN loaded USING (data_atualizacao)
"""

RELOADED_DAYS = f"""
WITH files AS (
    SELECT *, len({split_lines("body")}[2:]) AS n_records,
        landed_at >= extract_day + INTERVAL '2 days 3 hours' AS is_late
    FROM event_files
)
SELECT extract_day AS data_atualizacao, count(*) AS n_files,
    coalesce(sum(n_records) FILTER (NOT is_late), 0)::BIGINT AS n_before,
    sum(n_records)::BIGINT AS n_rows
FROM files GROUP BY 1 HAVING bool_or(is_late AND body <> '')
"""

HEADER_VALIDATION_RESULTS = f"""
WITH {_RECORDS_CTE},
headers AS (
    SELECT file_id, lines, {list(EVENT_FIELDS)} AS expected,
        coalesce({_parse_header("lines[1]")}, []) AS found
    FROM split
),
compared AS (
    SELECT *, list_filter(expected, lambda n: NOT list_contains(found, n)) AS absent FROM headers
)
SELECT file_id,
    CASE WHEN len(lines) = 0 THEN 'no_header' WHEN found = expected THEN 'ok'
        WHEN found[1:10] = expected THEN 'extra' WHEN len(absent) > 0 THEN 'missing'
        ELSE 'reordered' END AS verdict,
    len(found)::INT AS n_fields, coalesce(array_to_string(absent, ','), '') AS missing_names,
    len(lines[2:]) AS n_records
FROM compared
"""

EVENTS_BY_HEADER = rf"""
WITH texts AS (
    SELECT file_id, extract_day,
        regexp_replace({_strip_bom("body")}, '\r\n?', chr(10), 'g') AS content
    FROM event_files
),
split AS (
    SELECT file_id, extract_day, list_filter(
        regexp_extract_all(chr(10) || content, '\n({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*)', 1),
        lambda record: trim(record, ' ' || chr(9)) <> '') AS records
    FROM texts
),
headed AS (SELECT *, {_parse_header("records[1]")} AS names FROM split),
records AS (
    SELECT file_id, extract_day, names, unnest(records[2:]) AS record
    FROM headed WHERE list_contains(names, 'event_id')
)
SELECT file_id, {_COLUMNS_BY_NAME}, extract_day AS data_atualizacao
FROM (SELECT *, {split_fields("record")} AS cells FROM records)
"""

RECORD_OUTCOMES = rf"""
WITH {_RECORDS_CTE},
fates AS (
    SELECT file_id,
        CASE WHEN {_strip_bom("line")} = {_strip_bom("head")} THEN 'repeated_header'
            WHEN regexp_full_match(
                regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)[-1], '"([^"]|"")*')
                THEN 'open_quote'
            WHEN len(cells) <> 10 THEN 'wrong_width' ELSE 'loaded' END AS fate
    FROM parsed
)
SELECT file_id, count(fate) AS n_records, count(*) FILTER (fate = 'loaded') AS n_loaded,
    count(*) FILTER (fate = 'repeated_header') AS n_repeated_header,
    count(*) FILTER (fate = 'open_quote') AS n_open_quote,
    count(*) FILTER (fate = 'wrong_width') AS n_wrong_width
FROM event_files LEFT JOIN fates USING (file_id) GROUP BY file_id
"""
