WITH unchanged AS (
    SELECT id, username, email FROM dst_users ANTI JOIN user_changes USING (id)
), pairs AS (
    SELECT d.*, true AS on_username, c.seq, c.id AS taker
    FROM unchanged d
    JOIN user_changes c ON rtrim(lower(c.username), ' ') = rtrim(lower(d.username), ' ')
    UNION ALL
    SELECT d.*, false, c.seq, c.id
    FROM unchanged d
    JOIN user_changes c ON rtrim(lower(c.email), ' ') = rtrim(lower(d.email), ' ')
)
SELECT id, username, email, bool_or(on_username) AS by_username,
    bool_or(NOT on_username) AS by_email, count(DISTINCT seq) AS hits, min(seq) AS first_seq,
    arg_min(taker, seq) AS taken_by
FROM pairs
GROUP BY id, username, email
