SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM src_users
QUALIFY id = max(id) OVER (PARTITION BY rtrim(lower(username), ' '))
    AND id = max(id) OVER (PARTITION BY rtrim(lower(email), ' '))
