WITH source AS (
    SELECT * REPLACE (
        date_trunc('second', created_at) AS created_at,
        date_trunc('second', updated_at) AS updated_at
    )
    FROM src_users
), target AS (
    SELECT * REPLACE (
        date_trunc('second', created_at) AS created_at,
        date_trunc('second', updated_at) AS updated_at
    )
    FROM dst_users
), source_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM source)
    UNPIVOT INCLUDE NULLS (ours FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), target_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM target)
    UNPIVOT INCLUDE NULLS (theirs FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), pairs AS (
    SELECT * FROM source_cells JOIN target_cells USING (id, column_name)
)
SELECT column_name, count(id) AS compared_rows,
    count(*) FILTER (ours IS DISTINCT FROM theirs) AS differing_rows,
    count(theirs) FILTER (ours IS NULL) AS null_in_source,
    count(ours) FILTER (theirs IS NULL) AS null_in_target,
    count(*) FILTER (ours <> theirs AND rtrim(lower(ours), ' ') = rtrim(lower(theirs), ' '))
        AS spelling_only
FROM information_schema.columns LEFT JOIN pairs USING (column_name)
WHERE table_name = 'src_users' AND column_name <> 'id'
GROUP BY column_name
