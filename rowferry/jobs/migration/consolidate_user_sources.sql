WITH loaded AS (
    SELECT 'legacy_users' AS origin, id, name AS username, email, 1 AS load_no, row_no AS place
    FROM legacy_users
    UNION ALL
    SELECT 'src_users', id, username, email, 2, id FROM src_users
)
SELECT rtrim(lower(email), ' ') AS email_key, origin, id AS source_id, username, email,
    count(*) OVER (PARTITION BY email_key) AS merged_rows
FROM loaded
WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY load_no DESC, place DESC) = 1
