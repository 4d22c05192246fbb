WITH counts AS (
    SELECT (SELECT count(*) FROM consumers_copy) AS earlier, count(*) AS loaded,
        count(*) FILTER (left(org_no, 5) = '64407') AS deleted
    FROM consumers
)
SELECT 'pre' AS phase, 1 AS step, 'count' AS action, earlier AS row_count FROM counts
UNION ALL SELECT 'pre', 2, 'truncate', earlier FROM counts
UNION ALL SELECT 'pre', 3, 'count', 0
UNION ALL SELECT 'post', 1, 'count', loaded FROM counts
UNION ALL SELECT 'post', 2, 'delete', deleted FROM counts
UNION ALL SELECT 'post', 3, 'count', loaded - deleted FROM counts
