SELECT id, username, email, password, full_name, phone, status, age, created_at, updated_at, seq
FROM (SELECT DISTINCT * FROM user_changes)
QUALIFY seq = max(seq) OVER (PARTITION BY id)
    AND (username IS NULL OR seq = max(seq) OVER (PARTITION BY rtrim(lower(username), ' ')))
    AND (email IS NULL OR seq = max(seq) OVER (PARTITION BY rtrim(lower(email), ' ')))
