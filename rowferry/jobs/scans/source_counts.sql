SELECT 'table' AS source_kind, count(*) AS row_count FROM user_changes
UNION ALL SELECT 'table_where', count(*) FROM user_changes WHERE status = 1
UNION ALL SELECT 'query', count(*) FROM (SELECT DISTINCT id, status FROM user_changes)
UNION ALL SELECT 'query_where', count(DISTINCT id) FROM user_changes WHERE status = 1
