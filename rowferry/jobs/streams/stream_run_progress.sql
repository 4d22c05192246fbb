SELECT run_id, time_bucket(INTERVAL 5 SECOND, logged_at) AS window_start,
    coalesce(sum(records) FILTER (kind = 'read'), 0)::BIGINT AS read_records,
    coalesce(sum(records) FILTER (kind = 'written'), 0)::BIGINT AS written_records,
    coalesce(sum(records) FILTER (kind = 'failed'), 0)::BIGINT AS error_records,
    count(*) FILTER (kind IN ('read_error', 'write_error', 'queued')) AS retries
FROM (SELECT DISTINCT * FROM batch_log)
GROUP BY run_id, window_start
