SELECT id, count(*) AS deliveries, count(DISTINCT seq) AS changes, count(DISTINCT email) AS emails,
    max(updated_at) AS last_updated_at
FROM user_changes
GROUP BY id
HAVING count(DISTINCT seq) > 1
