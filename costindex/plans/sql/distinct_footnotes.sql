-- distinct_footnotes: reference result in DuckDB SQL over the survey tables.
WITH accepted AS (
    SELECT file_path, any_value(landed_at) AT TIME ZONE 'UTC' AS landed_at, any_value(Results) AS Results
    FROM responses
    WHERE Results IS NOT NULL AND (status IS NULL OR status = 'REQUEST_SUCCEEDED')
    GROUP BY file_path
),
series_rows AS (
    SELECT a.file_path, a.landed_at, s.seriesID AS series_id, s.data AS data
    FROM accepted a, unnest(a.Results.series) AS t(s)
),
elements AS (
    SELECT r.file_path, r.landed_at, r.series_id,
           d.year AS year_text, d.periodName AS period_name, d.value AS value_text,
           coalesce(array_to_string(list_transform(
               list_filter(d.footnotes, lambda n: n.text IS NOT NULL AND n.text <> ''),
               lambda n: regexp_replace(n.text, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '; '), '') AS footnotes
    FROM series_rows r, unnest(r.data) AS u(d)
),
obs AS (
    SELECT series_id, try_cast(year_text AS INTEGER) AS year, period_name,
           CASE WHEN regexp_full_match(regexp_replace(value_text, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(value_text, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS value,
           footnotes, file_path, landed_at
    FROM elements
)
SELECT footnotes, count(*) AS n FROM obs GROUP BY footnotes
