SELECT coalesce(s.id, t.id) AS id,
    CASE WHEN s.id IS NULL THEN 'deleted'
        WHEN t.id IS NULL THEN 'late_insert'
        WHEN date_trunc('second', s.updated_at) <> date_trunc('second', t.updated_at)
            THEN 'late_update'
        WHEN date_trunc('second', s.created_at) <> date_trunc('second', t.created_at)
            OR s.username IS DISTINCT FROM t.username
            OR s.email IS DISTINCT FROM t.email
            OR s.password IS DISTINCT FROM t.password
            OR s.full_name IS DISTINCT FROM t.full_name
            OR s.phone IS DISTINCT FROM t.phone
            OR s.status IS DISTINCT FROM t.status
            OR s.age IS DISTINCT FROM t.age
            THEN 'silent_change' END AS cause,
    s.updated_at AS source_updated_at, t.updated_at AS target_updated_at
FROM src_users s FULL JOIN dst_users t ON s.id = t.id
WHERE cause IS NOT NULL
    AND (s.id IS NULL OR s.updated_at <= (SELECT max(updated_at) FROM dst_users))
