WITH points AS (
    SELECT writer_name, records::BIGINT * column_count AS x, duration_ms AS y
    FROM sync_runs JOIN (SELECT DISTINCT * FROM batch_log) USING (run_id)
    WHERE kind = 'written' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT writer_name, count(*) AS writes,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS fixed_ms,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS ms_per_value,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY writer_name
