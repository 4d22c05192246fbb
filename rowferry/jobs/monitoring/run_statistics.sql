SELECT run_id,
    coalesce(sum(records) FILTER (kind = 'written'), 0)::BIGINT AS processed_records,
    coalesce(sum(records) FILTER (kind = 'failed'), 0)::BIGINT AS error_records,
    count(*) FILTER (kind = 'read') AS read_batches,
    count(*) FILTER (kind = 'written') AS written_batches,
    count(*) FILTER (kind = 'queued') AS retried_batches,
    count(*) FILTER (kind = 'failed') AS failed_batches,
    coalesce(sum(duration_ms) FILTER (kind IN ('read', 'read_error')), 0)::BIGINT AS read_ms,
    coalesce(
        sum(duration_ms) FILTER (kind IN ('written', 'write_error', 'queued', 'failed')), 0
    )::BIGINT AS write_ms,
    (epoch_us(max(logged_at)) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
    if(elapsed_seconds > 0, processed_records / elapsed_seconds, NULL) AS records_per_second
FROM sync_runs LEFT JOIN (SELECT DISTINCT * FROM batch_log) USING (run_id)
GROUP BY run_id, started_at
