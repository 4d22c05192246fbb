WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT created_at, row_number() OVER (ORDER BY created_at) AS place,
        count(*) OVER (ORDER BY created_at) AS tie_end, count(*) OVER () AS total
    FROM src_users
), paged(page_no, first_cursor, last_cursor, rows_read, rows_lost, passed) AS (
    SELECT 0::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP, 0::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT page_no + 1, opening.created_at, closing.created_at, closing.place - passed,
        closing.tie_end - closing.place, closing.tie_end
    FROM paged
    JOIN numbered opening ON opening.place = passed + 1
    JOIN numbered closing ON closing.place = least(passed + 1000, opening.total)
)
SELECT * EXCLUDE (passed) FROM paged WHERE page_no > 0
