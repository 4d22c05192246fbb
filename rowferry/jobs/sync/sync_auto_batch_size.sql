WITH counted(table_name, c, n) AS (
    SELECT 'src_users', (SELECT count(*) FROM (DESCRIBE src_users)), count(*) FROM src_users
    UNION ALL
    SELECT 'consumers', (SELECT count(*) FROM (DESCRIBE consumers)), count(*) FROM consumers
    UNION ALL
    SELECT 'lineitem', (SELECT count(*) FROM (DESCRIBE lineitem)), count(*) FROM lineitem
    UNION ALL
    SELECT 'nation', (SELECT count(*) FROM (DESCRIBE nation)), count(*) FROM nation
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM (DESCRIBE orders)), count(*) FROM orders
), sized AS (
    SELECT *,
        CASE WHEN table_name = 'orders' THEN 1000 ELSE least(200000, 3
            * CASE WHEN n <= 1000 THEN 100 WHEN n <= 10000 THEN 1000 WHEN n <= 100000 THEN 10000
                WHEN n <= 1000000 THEN 25000 WHEN n <= 10000000 THEN 50000 ELSE 100000 END
            * CASE WHEN n < 10000 THEN 8 WHEN n > 5000000 THEN 13 ELSE 10 END // 10)
        END::BIGINT AS batch_size,
        greatest(1000, least(65535 // c, 8 * 4194304 // (10 * (100 * c + 20)))) AS statement_limit
    FROM counted
)
SELECT table_name, c::INT AS column_count, n AS source_rows, batch_size, statement_limit,
    least(batch_size, statement_limit) AS applied_size, n AS target_rows
FROM sized
