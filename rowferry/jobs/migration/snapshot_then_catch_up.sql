WITH versions AS (
    SELECT id, username, email, password, full_name, phone, status, age, created_at, updated_at, seq
    FROM user_changes
    WHERE coalesce(
        length(username) <= 50 AND length(email) <= 100 AND length(password) <= 255
        AND coalesce(length(full_name), 0) <= 100 AND coalesce(length(phone), 0) <= 20
        AND created_at IS NOT NULL AND updated_at IS NOT NULL, false
    )
    UNION ALL
    SELECT *, NULL FROM src_users
), winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC NULLS LAST) = 1
)
SELECT * REPLACE (
    date_trunc('second', created_at) AS created_at,
    date_trunc('second', updated_at) AS updated_at
)
FROM winners
