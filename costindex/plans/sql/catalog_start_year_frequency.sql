-- catalog_start_year_frequency: reference result in DuckDB SQL over the survey tables.
SELECT 'spend' AS catalog, begin_year, count(*) AS n FROM spend_series GROUP BY begin_year
UNION ALL
SELECT 'price' AS catalog, begin_year, count(*) AS n FROM price_series GROUP BY begin_year
