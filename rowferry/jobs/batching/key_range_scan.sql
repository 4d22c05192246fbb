WITH bounded AS (
    SELECT cons_id, cust_id, CAST(min(cust_id) OVER () AS HUGEINT) AS low,
        max(cust_id) OVER () AS high
    FROM consumers
)
SELECT CAST(range_no AS INTEGER) AS range_no, count(cons_id) AS row_count,
    count(cons_id) - count(cust_id) AS null_rows, min(cust_id) AS first_key,
    max(cust_id) AS last_key
FROM generate_series(1, 24) AS ranges(range_no)
LEFT JOIN bounded ON range_no = coalesce((cust_id - low) * 24 // (high - low + 1) + 1, 1)
GROUP BY range_no
