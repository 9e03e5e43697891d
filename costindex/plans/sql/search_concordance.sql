-- search_concordance: reference result in DuckDB SQL over the survey tables.
SELECT ucc, eli, ucc_name, eli_title, ce_source FROM concordance
WHERE contains(lower(ucc_name), 'eggs') OR contains(lower(ucc_name), 'bakery')
   OR contains(lower(eli_title), 'eggs') OR contains(lower(eli_title), 'bakery')
