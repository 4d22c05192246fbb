WITH cells AS (
    SELECT 'src_users' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_users)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'consumers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM consumers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position, count(cells.column_name) AS row_count,
    row_count - count(text) AS null_rows, count(DISTINCT text) AS distinct_values,
    row_count > 0 AND distinct_values = row_count AS is_key
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('src_users', 'consumers')
GROUP BY table_name, column_name, ordinal_position
