SELECT DISTINCT *
FROM user_changes
ANTI JOIN (SELECT * FROM batch_log WHERE kind = 'written') USING (run_id, batch_id)
