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
), intact AS (
    SELECT * FROM source INTERSECT SELECT * FROM dst_users
)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM target) THEN 'missing'
    WHEN id NOT IN (SELECT id FROM intact) THEN 'changed' END AS mended
FROM source
