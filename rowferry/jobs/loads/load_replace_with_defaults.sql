WITH latest AS (
    SELECT * FROM user_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT * FROM dst_users ANTI JOIN latest USING (id)
UNION ALL
SELECT id, username, email, password, NULL, NULL, CAST(1 AS TINYINT), NULL,
    TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-01'
FROM latest
