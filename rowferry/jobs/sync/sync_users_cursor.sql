WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY id) - 1) // 20000 + 1 AS batch_id FROM src_users
)
SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM batched
QUALIFY id = max(id) OVER (PARTITION BY rtrim(lower(username), ' '))
    AND id = max(id) OVER (PARTITION BY rtrim(lower(email), ' '))
