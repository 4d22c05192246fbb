WITH source AS (
    SELECT * REPLACE (
        date_trunc('second', created_at) AS created_at,
        date_trunc('second', updated_at) AS updated_at
    )
    FROM src_users
), target AS (
    SELECT * REPLACE (
        date_trunc('second', created_at) AS created_at,
        date_trunc('second', updated_at) AS updated_at
    )
    FROM dst_users
)
SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'changed'
        END AS difference,
    CASE WHEN difference = 'changed' THEN concat_ws(',',
        if(s.username IS DISTINCT FROM t.username, 'username', NULL),
        if(s.email IS DISTINCT FROM t.email, 'email', NULL),
        if(s.password IS DISTINCT FROM t.password, 'password', NULL),
        if(s.full_name IS DISTINCT FROM t.full_name, 'full_name', NULL),
        if(s.phone IS DISTINCT FROM t.phone, 'phone', NULL),
        if(s.status IS DISTINCT FROM t.status, 'status', NULL),
        if(s.age IS DISTINCT FROM t.age, 'age', NULL),
        if(s.created_at IS DISTINCT FROM t.created_at, 'created_at', NULL),
        if(s.updated_at IS DISTINCT FROM t.updated_at, 'updated_at', NULL)
    ) END AS changed_columns
FROM source s FULL JOIN target t ON s.id = t.id
WHERE changed_columns IS DISTINCT FROM ''
