WITH changes AS (
    SELECT DISTINCT seq, id,
        username IS NULL OR email IS NULL OR password IS NULL
            OR created_at IS NULL OR updated_at IS NULL AS lacks_value,
        coalesce(length(username) > 50 OR length(email) > 100 OR length(password) > 255
            OR length(full_name) > 100 OR length(phone) > 20, false) AS too_long
    FROM user_changes
), kept AS (
    SELECT id, max(seq) AS stored_seq FROM changes WHERE NOT lacks_value GROUP BY id
)
SELECT seq, id,
    CASE WHEN lacks_value THEN 'rejected' WHEN seq = stored_seq THEN 'loaded'
        ELSE 'superseded' END AS outcome,
    stored_seq
FROM changes LEFT JOIN kept USING (id)
WHERE lacks_value OR too_long
