-- search_items: reference result in DuckDB SQL over the survey tables.
SELECT 'spend' AS outline, item_code, item_text AS name, display_level, sort_sequence
FROM spend_items WHERE contains(lower(item_text), 'egg')
UNION ALL
SELECT 'price' AS outline, item_code, item_name AS name, display_level, sort_sequence
FROM price_items WHERE contains(lower(item_name), 'egg')
