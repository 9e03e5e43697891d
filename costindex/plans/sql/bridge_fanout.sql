-- bridge_fanout: reference result in DuckDB SQL over the survey tables.
SELECT ucc, count(*) AS n, count(DISTINCT eli) AS n_eli FROM concordance GROUP BY ucc
