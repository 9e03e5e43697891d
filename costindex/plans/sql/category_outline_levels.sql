-- category_outline_levels: reference result in DuckDB SQL over the survey tables.
SELECT m.*,
       coalesce((SELECT p.expenditure_category FROM category_map p
                  WHERE p.id <= m.id AND p.level <= 0 ORDER BY p.id DESC LIMIT 1), '') AS level_0,
       coalesce((SELECT p.expenditure_category FROM category_map p
                  WHERE p.id <= m.id AND p.level <= 1 ORDER BY p.id DESC LIMIT 1), '') AS level_1,
       coalesce((SELECT p.expenditure_category FROM category_map p
                  WHERE p.id <= m.id AND p.level <= 2 ORDER BY p.id DESC LIMIT 1), '') AS level_2,
       coalesce((SELECT p.expenditure_category FROM category_map p
                  WHERE p.id <= m.id AND p.level <= 3 ORDER BY p.id DESC LIMIT 1), '') AS level_3,
       coalesce((SELECT p.expenditure_category FROM category_map p
                  WHERE p.id <= m.id AND p.level <= 4 ORDER BY p.id DESC LIMIT 1), '') AS level_4
FROM category_map m
