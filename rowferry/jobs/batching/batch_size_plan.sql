WITH counts(table_name, n) AS (
    SELECT 'src_users', count(*) FROM src_users
    UNION ALL SELECT 'user_changes', count(*) FROM user_changes
    UNION ALL SELECT 'legacy_users', count(*) FROM legacy_users
    UNION ALL SELECT 'consumers', count(*) FROM consumers
    UNION ALL SELECT 'orders', count(*) FROM orders
    UNION ALL SELECT 'lineitem', count(*) FROM lineitem
    UNION ALL SELECT 'nation', count(*) FROM nation
), sizes AS (
    SELECT *,
        CASE WHEN n < 5000 THEN n
            WHEN n <= 100000 THEN least(greatest(n // 15, 5000), 10000)
            WHEN n <= 1000000 THEN least(greatest(n // 15, 10000), 30000)
            ELSE least(greatest(n // 15, 20000), 100000) END AS optimal_size,
        if(n > 5000 AND n < 50000, optimal_size, 50000) AS read_size,
        CASE WHEN n <= 1000 THEN 100 WHEN n <= 10000 THEN 1000 WHEN n <= 100000 THEN 10000
            WHEN n <= 1000000 THEN 25000 WHEN n <= 10000000 THEN 50000 ELSE 100000 END AS base,
        CASE WHEN n < 10000 THEN 8 WHEN n > 5000000 THEN 13 ELSE 10 END AS tenths,
        least(greatest(base * 3 * tenths // 10, 100), 200000)::BIGINT AS write_size
    FROM counts
)
SELECT table_name, n AS total_rows, optimal_size,
    read_size AS read_batch_size, ceil(n / read_size)::BIGINT AS read_batches,
    write_size AS write_batch_size, ceil(n / write_size)::BIGINT AS write_batches
FROM sizes
