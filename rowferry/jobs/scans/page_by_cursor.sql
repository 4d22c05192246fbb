SELECT *, max(id) OVER () AS next_cursor
FROM (
    SELECT id, username, email, status
    FROM src_users
    WHERE (status = 1 OR status IS NULL) AND id > 100000
    ORDER BY id
    LIMIT 1000
)
