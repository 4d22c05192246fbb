WITH written AS (
    SELECT * FROM batch_log WHERE kind = 'written'
), unfinished AS (
    SELECT run_id, min(batch_id) AS resume_batch_id, count(DISTINCT batch_id) AS open_batches
    FROM batch_log ANTI JOIN written USING (run_id, batch_id)
    GROUP BY run_id
)
SELECT run_id, resume_batch_id,
    max(last_key) FILTER (batch_id < resume_batch_id) AS resume_after_key, open_batches,
    count(DISTINCT batch_id) FILTER (batch_id > resume_batch_id) AS batches_to_skip
FROM unfinished LEFT JOIN written USING (run_id)
GROUP BY run_id, resume_batch_id, open_batches
