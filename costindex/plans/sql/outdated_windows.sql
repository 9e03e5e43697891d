-- outdated_windows: reference result in DuckDB SQL over the survey tables.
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
both_catalogs AS (
    SELECT series_id, 0 AS priority, begin_year, end_year, end_period FROM sel_spend
    UNION ALL SELECT series_id, 1, begin_year, end_year, end_period FROM sel_price
),
ends AS (
    SELECT * FROM both_catalogs
    QUALIFY row_number() OVER (PARTITION BY series_id
                               ORDER BY priority DESC, begin_year DESC, end_year DESC, end_period DESC) = 1
),
newest AS (
    SELECT e.series_id, w.window_start, w.window_end, e.end_year, e.end_period,
           least(w.window_end, e.end_year) AS due_year, l.file_path, l.landed_at
    FROM ends e
    JOIN windows w ON e.begin_year <= w.window_end AND e.end_year >= w.window_start
    JOIN landed l ON l.series_id = e.series_id AND l.window_start = w.window_start AND l.window_end = w.window_end
                 AND (l.stem = 'batch' OR l.stem = l.series_id)
    QUALIFY row_number() OVER (PARTITION BY e.series_id, w.window_start
                               ORDER BY l.landed_at DESC, l.file_path DESC) = 1
),
files AS (
    SELECT file_path, Results FROM accepted QUALIFY row_number() OVER (PARTITION BY file_path) = 1
),
file_series AS (
    SELECT f.file_path, s.seriesID AS series_id, s.data AS data FROM files f, unnest(f.Results.series) AS t(s)
),
reported AS (
    SELECT r.file_path, r.series_id, d FROM file_series r, unnest(r.data) AS u(d)
),
judged AS (
    SELECT n.series_id, n.window_start, n.window_end, n.landed_at AS newest_landed,
           CAST(1 - max(CASE WHEN try_cast(o.d.year AS INTEGER) = n.due_year
                              AND (o.d.periodName = 'Annual'
                                   OR (n.due_year = n.end_year AND o.d.period = n.end_period)) THEN 1 ELSE 0 END)
                AS INTEGER) AS missing_end,
           count(*) FILTER (WHERE len(list_filter(o.d.footnotes, lambda x: x.code = 'P')) > 0) AS n_preliminary
    FROM newest n LEFT JOIN reported o ON o.file_path = n.file_path AND o.series_id = n.series_id
    GROUP BY ALL
)
SELECT *, CAST((row_number() OVER (PARTITION BY window_start ORDER BY series_id) - 1) // 50 AS INTEGER) AS batch
FROM judged WHERE missing_end = 1 OR n_preliminary > 0
