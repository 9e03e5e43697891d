-- coverage_gaps: reference result in DuckDB SQL over the survey tables.
WITH clean_spend AS (
    SELECT regexp_replace(series_id, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS series_id,
           regexp_replace(series_title, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS series_title,
           regexp_replace(category_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category_code,
           regexp_replace(item_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item_code,
           regexp_replace(demographics_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS demographics_code,
           regexp_replace(characteristics_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS characteristics_code,
           regexp_replace(process_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS process_code,
           begin_year,
           regexp_replace(begin_period, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS begin_period,
           end_year,
           regexp_replace(end_period, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS end_period
    FROM spend_series
),
sel_spend AS (
    SELECT * FROM clean_spend
    WHERE category_code IN ('EXPEND', 'INCOME') AND process_code = 'M' AND demographics_code = 'LB01'
),
clean_price AS (
    SELECT regexp_replace(series_id, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS series_id,
           regexp_replace(series_title, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS series_title,
           regexp_replace(area_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS area_code,
           regexp_replace(item_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS item_code,
           regexp_replace(seasonal, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS seasonal,
           regexp_replace(periodicity_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS periodicity_code,
           begin_year,
           regexp_replace(begin_period, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS begin_period,
           end_year,
           regexp_replace(end_period, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS end_period
    FROM price_series
),
sel_price AS (
    SELECT * FROM clean_price
    WHERE area_code = '0000' AND seasonal = 'U' AND periodicity_code IN ('R', 'S')
),
windows AS (
    SELECT * FROM (VALUES (1984, 2003), (2004, 2023), (2024, 2025)) AS w(window_start, window_end)
),
accepted AS (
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
),
wanted AS (
    SELECT DISTINCT s.series_id, w.window_start, w.window_end
    FROM (SELECT series_id, begin_year, end_year FROM sel_spend
          UNION ALL SELECT series_id, begin_year, end_year FROM sel_price) s
    JOIN windows w ON s.begin_year <= w.window_end AND s.end_year >= w.window_start
),
have AS (
    SELECT DISTINCT series_id, window_start, window_end FROM landed
    WHERE stem = 'batch' OR stem = series_id
),
gaps AS (
    SELECT * FROM wanted w
    WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.series_id = w.series_id
                      AND h.window_start = w.window_start AND h.window_end = w.window_end)
)
SELECT series_id, window_start, window_end,
       CAST((row_number() OVER (PARTITION BY window_start ORDER BY series_id) - 1) // 50 AS INTEGER) AS batch
FROM gaps
