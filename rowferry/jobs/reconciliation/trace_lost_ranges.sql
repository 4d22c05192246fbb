WITH numbered AS (
    SELECT id, row_number() OVER (ORDER BY id) AS place, max(id) OVER () AS highest FROM src_users
), lost AS (
    SELECT *, place - row_number() OVER (ORDER BY id) AS stretch
    FROM numbered ANTI JOIN dst_users USING (id)
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS row_count,
    bool_or(id = highest) AS at_end
FROM lost
GROUP BY stretch
