-- land_series: reference result in DuckDB SQL over the survey tables.
WITH accepted_rows AS (
    SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM responses
    WHERE Results IS NOT NULL AND (status IS NULL OR status = 'REQUEST_SUCCEEDED')
    QUALIFY row_number() OVER (PARTITION BY file_path) = 1
),
named AS (
    SELECT *,
           regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$', 1) AS stem,
           regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$', 2) AS ws,
           regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$', 3) AS we,
           regexp_extract(file_path, '^(.*/)?[^/]*$', 1) AS folder
    FROM accepted_rows
)
SELECT file_path, landed_at, status, responseTime, message, Results, raw_text
FROM named WHERE stem <> 'batch'
UNION ALL
SELECT n.folder || s.seriesID || '_' || n.ws || '_' || n.we || '.json' AS file_path, n.landed_at,
       NULL::VARCHAR AS status, NULL::INTEGER AS responseTime, NULL::VARCHAR[] AS message,
       {'series': [s]} AS Results, NULL::VARCHAR AS raw_text
FROM named n, unnest(n.Results.series) AS t(s)
WHERE n.stem = 'batch' AND s IS NOT NULL AND s.seriesID IS NOT NULL
