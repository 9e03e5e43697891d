-- outline_slice: reference result in DuckDB SQL over the survey tables.
WITH RECURSIVE items AS (
    SELECT * FROM spend_items
),
parents AS (
    SELECT m.*,
           (SELECT p.item_code FROM items p
            WHERE p.display_level = m.display_level - 1
              AND (p.sort_sequence < m.sort_sequence
                   OR (p.sort_sequence = m.sort_sequence AND p.item_code < m.item_code))
            ORDER BY p.sort_sequence DESC, p.item_code DESC LIMIT 1) AS parent_code
    FROM items m
),
chain AS (
    SELECT item_code, parent_code AS cur, [item_text] AS names FROM parents
    UNION ALL
    SELECT c.item_code, p.parent_code, list_prepend(p.item_text, c.names)
    FROM chain c JOIN parents p ON p.item_code = c.cur
),
done AS (
    SELECT item_code, names FROM chain WHERE cur IS NULL
),
hierarchy AS (
    SELECT p.subcategory_code, p.item_code, p.item_text, p.display_level, p.selectable, p.sort_sequence, p.parent_code, d.names AS ancestors,
           array_to_string(list_filter(d.names, lambda x: x <> ''), ' > ') AS path,
           CAST(len(d.names) AS INTEGER) AS depth
    FROM parents p JOIN done d ON d.item_code = p.item_code
)
SELECT item_code, item_text AS name, display_level, sort_sequence, path,
       row_number() OVER (ORDER BY sort_sequence, item_code) AS seq
FROM hierarchy WHERE display_level BETWEEN 0 AND 3
