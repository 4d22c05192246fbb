WITH intact AS (
    SELECT * EXCLUDE (ppm_flag, ppm_type, user_type) FROM consumers
    INTERSECT SELECT * FROM consumers_copy
), sides AS (
    SELECT cons_id, 'kept' AS side FROM intact
    UNION ALL SELECT cons_id, 'source' FROM consumers
    UNION ALL SELECT cons_id, 'target' FROM consumers_copy
)
SELECT cons_id, count(*) FILTER (side = 'kept') AS kept_rows,
    count(*) FILTER (side = 'target') - kept_rows AS deleted_rows,
    count(*) FILTER (side = 'source') - kept_rows AS inserted_rows
FROM sides
GROUP BY cons_id
HAVING deleted_rows + inserted_rows > 0
