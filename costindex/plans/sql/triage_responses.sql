-- triage_responses: reference result in DuckDB SQL over the survey tables.
SELECT DISTINCT file_path,
       CASE WHEN status IS NOT NULL AND status <> 'REQUEST_SUCCEEDED' THEN 'rejected'
            WHEN Results IS NOT NULL THEN 'accepted' ELSE 'unreadable' END AS verdict,
       status,
       CAST(coalesce(len(Results.series), 0) AS INTEGER) AS n_series,
       CAST(coalesce(list_sum(list_transform(Results.series, lambda s: coalesce(len(s.data), 0))), 0) AS BIGINT)
           AS n_observations
FROM responses
