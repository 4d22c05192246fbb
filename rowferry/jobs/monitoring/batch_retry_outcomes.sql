SELECT run_id, batch_id, max(records) AS records, count(*) FILTER (kind = 'written') AS writes,
    count(*) FILTER (kind IN ('write_error', 'queued', 'failed')) AS failed_attempts,
    CASE WHEN writes > 1 THEN 'doubled'
        WHEN writes = 1 THEN if(failed_attempts > 0, 'recovered', 'clean')
        WHEN bool_or(kind = 'failed') THEN 'lost' ELSE 'pending' END AS state,
    min(logged_at) FILTER (kind IN ('write_error', 'queued', 'failed')) AS first_failed_at,
    min(logged_at) FILTER (kind = 'written') AS written_at
FROM (SELECT DISTINCT * FROM batch_log)
GROUP BY run_id, batch_id
