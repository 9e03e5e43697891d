-- outline_level_frequency: reference result in DuckDB SQL over the survey tables.
SELECT 'spend' AS outline, display_level, count(*) AS n FROM spend_items GROUP BY display_level
UNION ALL
SELECT 'price' AS outline, display_level, count(*) AS n FROM price_items GROUP BY display_level
