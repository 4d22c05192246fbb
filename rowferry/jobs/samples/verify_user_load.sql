SELECT 'src_users' AS table_name, count(*) AS total_records,
    count(*) FILTER (status = 1) AS active_users, count(*) FILTER (status = 0) AS inactive_users,
    min(created_at) AS earliest_record, max(created_at) AS latest_record
FROM src_users
UNION ALL
SELECT 'dst_users', count(*), count(*) FILTER (status = 1), count(*) FILTER (status = 0),
    min(created_at), max(created_at)
FROM dst_users
