WITH first_run AS (
    SELECT max(updated_at) AS mark, count(*) AS held FROM dst_users
), taken AS (
    SELECT id, updated_at FROM src_users, first_run WHERE mark IS NULL OR updated_at > mark
), second_run AS (
    SELECT max(updated_at) AS latest, count(*) AS loaded,
        count(*) FILTER (id NOT IN (SELECT id FROM dst_users)) AS inserted
    FROM taken
), both_runs AS (
    SELECT *, coalesce(latest, mark) AS last_mark FROM first_run, second_run
)
SELECT 1 AS run_no, NULL::TIMESTAMP AS old_mark, mark AS new_mark, held AS loaded_rows,
    held AS inserted_rows, 0::BIGINT AS replaced_rows, held AS target_rows
FROM both_runs
UNION ALL
SELECT 2, mark, last_mark, loaded, inserted, loaded - inserted, held + inserted FROM both_runs
UNION ALL
SELECT 3, last_mark, last_mark, 0, 0, 0, held + inserted FROM both_runs
