-- yearly_price_changes: reference result in DuckDB SQL over the survey tables.
WITH current_values AS (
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
    SELECT series_id, year, period_name, value, footnotes, file_path, landed_at FROM obs
    QUALIFY row_number() OVER (PARTITION BY series_id, year, period_name
                               ORDER BY landed_at DESC, file_path DESC, value DESC NULLS LAST, footnotes DESC) = 1
),
wanted AS (
    WITH clean_price AS (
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
    )
    SELECT * FROM sel_price
),
prices AS (
    SELECT * FROM current_values WHERE series_id IN (SELECT series_id FROM wanted)
)
SELECT p.series_id, p.year, p.period_name, p.value, b.value AS previous_value,
       p.value / nullif(b.value, 0) - 1 AS change
FROM prices p LEFT JOIN prices b
  ON b.series_id = p.series_id AND b.period_name = p.period_name AND b.year = p.year - 1
