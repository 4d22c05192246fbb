WITH taken AS (
    SELECT *, (SELECT max(id) FROM dst_users) AS old_mark, max(id) OVER () AS new_mark
    FROM src_users
    WHERE coalesce(id > (SELECT max(id) FROM dst_users), true)
)
SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM taken
