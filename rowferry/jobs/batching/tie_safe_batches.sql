SELECT batch_id, count(*) AS row_count, count(DISTINCT id) AS key_count, min(id) AS first_id,
    max(id) AS last_id
FROM (SELECT id, (rank() OVER (ORDER BY id) - 1) // 1000 + 1 AS batch_id FROM user_changes)
GROUP BY batch_id
