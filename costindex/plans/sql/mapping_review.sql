-- mapping_review: reference result in DuckDB SQL over the survey tables.
WITH selected AS (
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
    SELECT series_id, CASE WHEN regexp_full_match(prep, '[0-9]+') THEN prep || '0' ELSE prep END AS cu_code,
           regexp_full_match(prep, '[0-9]+') AS is_ucc
    FROM (SELECT series_id, substring(series_id || '1', 11, 5) AS prep FROM selected)
),
categories AS (
    SELECT id, expenditure_category, use_1997, series_id_cx_all_consumer_units, series_id_cu AS assigned,
           substring(series_id_cx_all_consumer_units, 4, 6) AS cx_code
    FROM category_map WHERE series_category = 'expenditure'
),
candidates AS (
    SELECT c.id, p.series_id FROM categories c JOIN prices p ON p.is_ucc AND p.cu_code = c.cx_code
    UNION
    SELECT c.id, p.series_id FROM categories c JOIN concordance k ON k.ucc = c.cx_code
    JOIN prices p ON NOT p.is_ucc AND p.cu_code = k.eli
),
pairs AS (
    SELECT id, series_id FROM candidates
    UNION
    SELECT id, assigned FROM categories WHERE assigned IS NOT NULL
)
SELECT c.id, c.expenditure_category, c.use_1997, c.series_id_cx_all_consumer_units, p.series_id AS series_id_cu,
       CASE WHEN p.series_id IS NULL THEN 'none'
            WHEN k.series_id IS NULL THEN 'unsupported'
            WHEN p.series_id = c.assigned THEN 'confirmed' ELSE 'proposed' END AS verdict
FROM categories c
LEFT JOIN pairs p ON p.id = c.id
LEFT JOIN candidates k ON k.id = p.id AND k.series_id = p.series_id
