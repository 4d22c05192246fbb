WITH taken AS (
    SELECT *, true AS loaded
    FROM src_users
    WHERE coalesce(updated_at > (SELECT max(updated_at) FROM dst_users), true)
)
SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM taken
UNION ALL
SELECT *, false FROM dst_users ANTI JOIN taken USING (id)
