WITH latest AS (
    SELECT * FROM user_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT id, username, email, password, full_name, phone, status, age, created_at, updated_at, seq
FROM latest
UNION ALL
SELECT *, NULL FROM dst_users ANTI JOIN latest USING (id)
