SELECT *, (row_num - 1) // 1000 + 1 AS page_no
FROM (
    SELECT seq, id, row_number() OVER (ORDER BY id, seq) AS row_num
    FROM (SELECT DISTINCT seq, id FROM user_changes)
)
