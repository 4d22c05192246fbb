WITH taken AS (
    SELECT id, username, email, age, created_at, updated_at
    FROM src_users
    WHERE id > 1000 AND created_at > TIMESTAMP '2023-01-01'
)
SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM taken
UNION ALL
SELECT id, username, email, age, created_at, updated_at FROM dst_users ANTI JOIN taken USING (id)
