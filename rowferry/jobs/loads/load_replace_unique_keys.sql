SELECT id, username, email, password, full_name, phone, status, age, created_at, updated_at, seq
FROM (SELECT DISTINCT * FROM user_changes)
QUALIFY seq = max(seq) OVER (PARTITION BY id)
    AND (username IS NULL OR seq = max(seq) OVER (PARTITION BY rtrim(lower(username), ' ')))
    AND (email IS NULL OR seq = max(seq) OVER (PARTITION BY rtrim(lower(email), ' ')))
UNION ALL
SELECT d.*, NULL
FROM dst_users d
ANTI JOIN user_changes a ON a.id = d.id
ANTI JOIN user_changes b ON rtrim(lower(b.username), ' ') = rtrim(lower(d.username), ' ')
ANTI JOIN user_changes c ON rtrim(lower(c.email), ' ') = rtrim(lower(d.email), ' ')
