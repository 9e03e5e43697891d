-- landed_series_windows: reference result in DuckDB SQL over the survey tables.
WITH accepted AS (
    SELECT file_path, any_value(landed_at) AT TIME ZONE 'UTC' AS landed_at, any_value(Results) AS Results
    FROM responses
    WHERE Results IS NOT NULL AND (status IS NULL OR status = 'REQUEST_SUCCEEDED')
    GROUP BY file_path
),
named AS (
    SELECT file_path, landed_at, Results,
           regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$', 1) AS stem,
           regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$', 2) AS ws,
           regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$', 3) AS we
    FROM accepted
),
landed AS (
    SELECT n.file_path, n.landed_at, n.stem, CAST(n.ws AS INTEGER) AS window_start, CAST(n.we AS INTEGER) AS window_end,
           s.seriesID AS series_id
    FROM named n, unnest(n.Results.series) AS t(s)
    WHERE n.stem <> '' AND s.seriesID IS NOT NULL
)
SELECT series_id, window_start, window_end, count(DISTINCT file_path) AS n_files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM landed GROUP BY series_id, window_start, window_end
