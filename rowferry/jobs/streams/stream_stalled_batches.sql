WITH batches AS (
    SELECT run_id, batch_id, min(logged_at) FILTER (kind = 'read') AS read_at,
        min(logged_at) FILTER (kind = 'written') AS written_at,
        max(records) FILTER (kind = 'read') AS records, bool_or(kind = 'failed') AS given_up
    FROM batch_log
    GROUP BY run_id, batch_id
)
SELECT * FROM batches
WHERE read_at + INTERVAL 5 MINUTE < (SELECT max(logged_at) FROM batch_log)
    AND (written_at IS NULL OR written_at > read_at + INTERVAL 5 MINUTE)
