WITH judged AS (
    SELECT DISTINCT seq, run_id, batch_id, coalesce(
        length(username) <= 50 AND length(email) <= 100 AND length(password) <= 255
        AND coalesce(length(full_name), 0) <= 100 AND coalesce(length(phone), 0) <= 20
        AND created_at IS NOT NULL AND updated_at IS NOT NULL, false
    ) AS good
    FROM user_changes
)
SELECT run_id, batch_id, count(*) AS row_count, count(*) FILTER (NOT good) AS bad_rows,
    bool_and(good) AS committed, if(bool_and(good), count(*), 0) AS loaded_rows,
    if(bool_and(good), 0, count(*)) AS error_records, min(seq) FILTER (NOT good) AS first_bad_seq
FROM judged
GROUP BY run_id, batch_id
