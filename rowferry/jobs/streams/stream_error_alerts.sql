WITH summed AS (
    SELECT *, sum(if(kind = 'failed', records, 0)) OVER so_far::BIGINT AS error_records,
        sum(if(kind = 'written', records, 0)) OVER so_far::BIGINT AS processed_records
    FROM (SELECT DISTINCT * FROM batch_log)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY logged_at, log_id)
)
SELECT run_id, batch_id, logged_at, error_records, processed_records,
    CASE WHEN coalesce(record_limit, 0) BETWEEN 0 AND error_records - 1 THEN 'record'
        WHEN percent_limit > 0 AND processed_records > 0
            AND error_records / processed_records > percent_limit THEN 'percent' END AS limit_kind
FROM summed JOIN sync_runs USING (run_id)
WHERE kind = 'failed' AND limit_kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, log_id) = 1
