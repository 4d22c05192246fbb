WITH hits AS (
    SELECT id,
        (SELECT min(d.id) FROM dst_users d WHERE d.id = s.id) AS by_id,
        (SELECT min(d.id) FROM dst_users d
            WHERE rtrim(lower(d.username), ' ') = rtrim(lower(s.username), ' ')) AS by_username,
        (SELECT min(d.id) FROM dst_users d
            WHERE rtrim(lower(d.email), ' ') = rtrim(lower(s.email), ' ')) AS by_email
    FROM src_users s
)
SELECT id,
    CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_username IS NOT NULL THEN 'username'
        WHEN by_email IS NOT NULL THEN 'email' END AS conflict,
    coalesce(by_id, by_username, by_email) AS target_id,
    CAST(list_count([by_id, by_username, by_email]) AS INTEGER) AS keys_hit
FROM hits
