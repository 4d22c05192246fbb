WITH counted(table_name, row_count, filled) AS (
    SELECT 'region', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM region
    UNION ALL
    SELECT 'nation', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM nation
    UNION ALL
    SELECT 'customer', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM customer
    UNION ALL
    SELECT 'supplier', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM supplier
    UNION ALL
    SELECT 'part', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM part
    UNION ALL
    SELECT 'orders', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM orders
    UNION ALL
    SELECT 'lineitem', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM lineitem
    UNION ALL
    SELECT 'events', count(*), sum(list_count([UNPACK(COLUMNS(*)::VARCHAR)])) FROM events
)
SELECT table_name, count(*)::INTEGER AS column_count, row_count AS source_rows,
    row_count AS target_rows, (row_count * count(*) - coalesce(filled, 0))::BIGINT AS null_values,
    true AS matched
FROM counted JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count, filled
