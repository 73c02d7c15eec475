"""DuckDB reference queries for :mod:`daylake.plans.objects`."""

# `usable` holds the valid copy requests, with `turn` as their sequence number. `sources` holds the
# stored objects, aliased to the source join keys.
_COPIES_CTE = """
usable AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, copy_id) AS turn FROM copy_requests
    WHERE src_bucket <> '' AND src_key <> '' AND dst_bucket <> '' AND dst_key <> ''
        AND (src_bucket <> dst_bucket OR src_key <> dst_key)
),
sources AS (SELECT bucket AS src_bucket, object_key AS src_key, content FROM lake_objects)"""

OBJECT_RECEIPTS = """
SELECT bucket, object_key, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM lake_objects
"""

UPLOAD_RECEIPTS = """
SELECT 'example-archive' AS bucket,
    format('events/{}/{}.csv', strftime(extract_day, '%Y%m%d'), file_id) AS object_key,
    strlen(body) AS n_bytes, sha256(body) AS sha256, NULL::VARCHAR AS error
FROM event_files
"""

COPY_RECEIPTS = f"""
WITH {_COPIES_CTE},
decided AS (
    SELECT copy_id, content,
        CASE WHEN content IS NULL THEN 'missing_source'
            WHEN turn < max(turn) OVER (PARTITION BY dst_bucket, dst_key, content IS NULL)
                THEN 'superseded'
            ELSE 'copied' END AS outcome
    FROM usable LEFT JOIN sources USING (src_bucket, src_key)
)
SELECT copy_id, coalesce(outcome, 'invalid') AS outcome,
    CASE outcome WHEN 'copied' THEN octet_length(content) END AS n_bytes,
    CASE outcome WHEN 'copied' THEN sha256(content) END AS sha256
FROM copy_requests LEFT JOIN decided USING (copy_id)
"""

REPLAYED_DESTINATIONS = f"""
WITH RECURSIVE {_COPIES_CTE},
effective AS (
    SELECT usable.* FROM usable SEMI JOIN sources USING (src_bucket, src_key)
    UNION
    SELECT later.* FROM effective AS earlier JOIN usable AS later
        ON later.src_bucket = earlier.dst_bucket AND later.src_key = earlier.dst_key
        AND later.turn > earlier.turn
),
fed AS (
    SELECT *, (
        SELECT max(turn) FROM effective AS earlier
        WHERE earlier.dst_bucket = later.src_bucket AND earlier.dst_key = later.src_key
            AND earlier.turn < later.turn) AS fed_by
    FROM effective AS later
),
traced AS (
    SELECT turn, copy_id, dst_bucket, dst_key, src_bucket, src_key, 1 AS n_hops
    FROM fed WHERE fed_by IS NULL
    UNION ALL
    SELECT fed.turn, fed.copy_id, fed.dst_bucket, fed.dst_key, traced.src_bucket, traced.src_key,
        n_hops + 1
    FROM traced JOIN fed ON fed_by = traced.turn
)
SELECT dst_bucket, dst_key, copy_id, src_bucket AS origin_bucket, src_key AS origin_key, n_hops,
    sha256(content) AS sha256
FROM traced JOIN sources USING (src_bucket, src_key)
QUALIFY turn = max(turn) OVER (PARTITION BY dst_bucket, dst_key)
"""

SYNC_ACTIONS = """
WITH prd AS (FROM lake_objects WHERE bucket = 'example-lake-prd'),
hlg AS (FROM lake_objects WHERE bucket = 'example-lake-hlg')
SELECT object_key,
    CASE WHEN hlg.content IS NULL THEN 'created' WHEN prd.content IS NULL THEN 'target_only'
        WHEN prd.content = hlg.content THEN 'unchanged' ELSE 'replaced' END AS action,
    CASE WHEN action IN ('created', 'replaced') THEN octet_length(prd.content) ELSE 0 END
        AS bytes_copied,
    sha256(coalesce(prd.content, hlg.content)) AS sha256
FROM prd FULL JOIN hlg USING (object_key)
"""

COPY_VALIDATION_RESULTS = f"""
WITH {_COPIES_CTE},
destinations AS (
    SELECT count(*) AS n_requests, count(DISTINCT (src_bucket, src_key)) AS n_sources,
        max(turn) AS turn
    FROM usable GROUP BY dst_bucket, dst_key
)
SELECT dst_bucket, dst_key, n_requests, n_sources, copy_id,
    CASE WHEN sources.content IS NULL AND stored.content IS NULL THEN 'both_missing'
        WHEN sources.content IS NULL THEN 'source_missing'
        WHEN stored.content IS NULL THEN 'destination_missing'
        WHEN sources.content = stored.content THEN 'equal' ELSE 'different' END AS verdict
FROM destinations JOIN usable USING (turn) LEFT JOIN sources USING (src_bucket, src_key)
LEFT JOIN lake_objects AS stored ON bucket = dst_bucket AND object_key = dst_key
"""

REACHABLE_LOCATIONS = f"""
WITH RECURSIVE {_COPIES_CTE},
links AS (SELECT DISTINCT src_bucket, src_key, dst_bucket, dst_key FROM usable),
walks AS (
    SELECT bucket AS origin_bucket, object_key AS origin_key, bucket, object_key,
        [[bucket, object_key]] AS visited
    FROM lake_objects
    UNION ALL
    SELECT origin_bucket, origin_key, dst_bucket, dst_key, visited || [[dst_bucket, dst_key]]
    FROM walks JOIN links ON src_bucket = bucket AND src_key = object_key
    WHERE NOT list_contains(visited, [dst_bucket, dst_key])
)
SELECT origin_bucket, origin_key, bucket AS dst_bucket, object_key AS dst_key,
    min(len(visited) - 1)::INT AS n_hops
FROM walks WHERE len(visited) > 1 GROUP BY 1, 2, 3, 4
"""

FOLDER_TOTALS = """
WITH prefixes AS (
    SELECT bucket, object_key, modified_at, octet_length(content) AS size,
        left(object_key, unnest(range(length(object_key) + 1))) AS folder
    FROM lake_objects
)
SELECT bucket, folder, count(*) AS n_objects, sum(size)::BIGINT AS n_bytes, max(size) AS max_bytes,
    count(*) FILTER (size = 0) AS n_empty,
    count(*) FILTER (string_split(object_key, '/')[-1][1] IN ('.', '_')) AS n_hidden,
    max(modified_at) AS last_modified
FROM prefixes WHERE folder = '' OR ends_with(folder, '/') GROUP BY 1, 2
"""

DUPLICATE_OBJECTS = """
SELECT bucket, object_key, first(bucket) OVER alike AS original_bucket,
    first(object_key) OVER alike AS original_key, octet_length(content) AS n_bytes,
    sha256(content) AS sha256,
    row_number() OVER (PARTITION BY content, bucket ORDER BY modified_at, object_key) > 1
        AS same_bucket
FROM lake_objects WHERE octet_length(content) > 0
WINDOW alike AS (PARTITION BY content ORDER BY modified_at, bucket, object_key)
QUALIFY row_number() OVER alike > 1
"""

LANDING_GAPS = r"""
WITH keys AS (
    SELECT bucket, string_split(object_key, '/') AS parts
    FROM lake_objects WHERE octet_length(content) > 0
),
extracts AS (
    SELECT DISTINCT bucket, array_to_string(parts[:-3], '/') AS prefix,
        try_strptime(parts[-2], '%Y%m%d')::DATE AS landed
    FROM keys
    WHERE len(parts) >= 3 AND regexp_full_match(parts[-2], '20\d{6}')
        AND parts[-1][1] NOT IN ('', '.', '_')
)
SELECT bucket, prefix, landed + 1 AS first_day,
    lead(landed) OVER (PARTITION BY bucket, prefix ORDER BY landed) - 1 AS last_day,
    (last_day - landed)::INT AS n_days
FROM extracts WHERE prefix <> '' AND landed IS NOT NULL QUALIFY n_days > 0
"""
