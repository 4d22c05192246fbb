SELECT grouping(org_no) = 1 AS is_total, org_no, count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS target_rows, target_rows - source_rows AS difference,
    CASE sign(difference) WHEN -1 THEN 'short' WHEN 1 THEN 'over' ELSE 'matched' END AS verdict
FROM (
    SELECT org_no, true AS in_source FROM consumers
    UNION ALL SELECT org_no, false FROM consumers_copy
)
GROUP BY ROLLUP (org_no)
