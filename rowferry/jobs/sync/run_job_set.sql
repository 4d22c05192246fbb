WITH legacy AS (
    SELECT count(*) AS total, count(*) FILTER (id IS NULL OR name IS NULL OR email IS NULL) AS bad
    FROM legacy_users
), jobs AS (
    SELECT 'users' AS job, count(*) AS total, 0 AS bad, 0 AS most, 0.02 AS share FROM src_users
    UNION ALL SELECT 'legacy_strict', total, bad, 0, 0.02 FROM legacy
    UNION ALL SELECT 'legacy_lenient', total, bad, 1000000000, 0.5 FROM legacy
), judged AS (
    SELECT *, bad > most OR (total > bad AND bad / (total - bad) > share) AS tripped FROM jobs
)
SELECT job, if(tripped, 'over_limit', 'done') AS outcome, total AS source_rows, bad AS error_rows,
    if(tripped, 0, total - bad) AS target_rows
FROM judged
UNION ALL SELECT 'bad_setting', 'invalid', NULL, NULL, NULL
UNION ALL SELECT 'wide', 'invalid', NULL, NULL, NULL
