SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM (SELECT username, email, age, created_at, updated_at FROM src_users WHERE id > 100000)
