SELECT run_id, coalesce(sum(records) FILTER (kind = 'written'), 0)::BIGINT AS processed_records,
    target_after - target_before AS target_growth,
    CASE WHEN total_records IS NULL THEN 'uncounted'
        WHEN processed_records > total_records THEN 'over_count'
        WHEN processed_records < total_records THEN 'under_count'
        WHEN target_growth IS NULL THEN 'target_unknown'
        WHEN target_growth = processed_records THEN 'ok'
        WHEN target_growth < processed_records AND write_mode IN ('replace', 'update') THEN 'ok'
        ELSE 'target_mismatch' END AS verdict
FROM sync_runs LEFT JOIN (SELECT DISTINCT * FROM batch_log) USING (run_id)
GROUP BY run_id, total_records, target_before, target_after, write_mode
