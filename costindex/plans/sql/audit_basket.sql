-- audit_basket: reference result in DuckDB SQL over the survey tables.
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
),
clean_spend AS (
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
groups AS (
    SELECT DISTINCT 'B01' || regexp_replace(characteristics_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') || 'M' AS type_of_quintile,
           regexp_replace(characteristics_text, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS type_of_quintile_txt
    FROM characteristics
    WHERE regexp_replace(demographics_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'LB01'
      AND regexp_replace(characteristics_code, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('01', '02', '03', '04', '05', '06', 'A1', 'A2')
),
per_group AS (
    SELECT m.id, m.level, m.series_category, m.expenditure_category, m.use_1997,
           g.type_of_quintile, g.type_of_quintile_txt,
           replace(m.series_id_cx_all_consumer_units, 'B0101M', g.type_of_quintile) AS series_id_cx,
           m.series_id_cu
    FROM category_map m CROSS JOIN groups g
),
extended AS (
    SELECT p.*, cx.series_title AS cx_series_title, cu.series_title AS cu_series_title,
           cx.begin_year AS cx_begin_year, cx.end_year AS cx_end_year,
           cu.begin_year AS cu_begin_year, cu.end_year AS cu_end_year
    FROM per_group p
    LEFT JOIN clean_spend cx ON cx.series_id = p.series_id_cx
    LEFT JOIN clean_price cu ON cu.series_id = p.series_id_cu
),
spine AS (
    SELECT e.id, e.level, e.series_category, e.expenditure_category, e.use_1997, e.type_of_quintile, e.type_of_quintile_txt, e.series_id_cx, e.series_id_cu, CAST(y.year AS INTEGER) AS year
    FROM extended e CROSS JOIN range(1997, 2022) AS y(year)
),
annual AS (
    SELECT series_id, year, value, footnotes FROM obs WHERE period_name = 'Annual'
),
basket_panel AS (
    SELECT s.id, s.level, s.expenditure_category, s.use_1997, s.type_of_quintile, s.type_of_quintile_txt,
           s.year, s.series_id_cx, s.series_id_cu,
           a.value AS cx_value, b.value AS cu_value, a.footnotes AS cx_footnotes, b.footnotes AS cu_footnotes,
           CAST(a.value IS NOT NULL AND b.value IS NOT NULL AS INTEGER) AS is_valid_data
    FROM spine s
    LEFT JOIN annual a ON a.series_id = s.series_id_cx AND a.year = s.year
    LEFT JOIN annual b ON b.series_id = s.series_id_cu AND b.year = s.year
    WHERE s.series_category = 'expenditure' AND s.use_1997 = 1
),
expenditure_panel AS (
    SELECT s.id, s.level, s.expenditure_category, s.use_1997, s.type_of_quintile, s.type_of_quintile_txt,
           s.year, s.series_id_cx, s.series_id_cu,
           a.value AS cx_value, b.value AS cu_value, a.footnotes AS cx_footnotes, b.footnotes AS cu_footnotes,
           CAST(a.value IS NOT NULL AND b.value IS NOT NULL AS INTEGER) AS is_valid_data
    FROM spine s
    LEFT JOIN annual a ON a.series_id = s.series_id_cx AND a.year = s.year
    LEFT JOIN annual b ON b.series_id = s.series_id_cu AND b.year = s.year
    WHERE s.series_category = 'expenditure'
),
basket AS (
    SELECT year, type_of_quintile_txt, sum(cx_value) AS basket_spending
    FROM basket_panel WHERE type_of_quintile IN ('B0101M', 'B0102M', 'B0103M', 'B0104M', 'B0105M', 'B0106M') GROUP BY year, type_of_quintile_txt
),
total AS (
    SELECT year, type_of_quintile_txt, sum(cx_value) AS total_spending
    FROM expenditure_panel
    WHERE type_of_quintile IN ('B0101M', 'B0102M', 'B0103M', 'B0104M', 'B0105M', 'B0106M') AND regexp_replace(expenditure_category, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'Average annual expenditures'
    GROUP BY year, type_of_quintile_txt
)
SELECT coalesce(b.year, t.year) AS year, coalesce(b.type_of_quintile_txt, t.type_of_quintile_txt) AS type_of_quintile_txt,
       b.basket_spending, t.total_spending, b.basket_spending - t.total_spending AS difference
FROM basket b FULL JOIN total t ON b.year = t.year AND b.type_of_quintile_txt = t.type_of_quintile_txt
