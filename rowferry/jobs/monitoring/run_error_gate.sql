SELECT run_id,
    coalesce(sum(records) FILTER (kind = 'written'), 0)::BIGINT AS processed_records,
    coalesce(sum(records) FILTER (kind = 'failed'), 0)::BIGINT AS error_records,
    coalesce(record_limit, 0) BETWEEN 0 AND error_records - 1 AS over_record_limit,
    coalesce(percent_limit, 0) > 0 AND processed_records > 0
        AND error_records / processed_records > percent_limit AS over_percent_limit,
    over_record_limit OR over_percent_limit AS tripped
FROM sync_runs LEFT JOIN (SELECT DISTINCT * FROM batch_log) USING (run_id)
GROUP BY run_id, record_limit, percent_limit
