WITH counted AS (
    SELECT * EXCLUDE (in_source), count(*) FILTER (in_source) AS source_copies,
        count(*) FILTER (NOT in_source) AS target_copies
    FROM (
        SELECT * EXCLUDE (ppm_flag, ppm_type, user_type), true AS in_source FROM consumers
        UNION ALL SELECT *, false FROM consumers_copy
    )
    GROUP BY ALL
)
SELECT * FROM counted WHERE source_copies <> target_copies
