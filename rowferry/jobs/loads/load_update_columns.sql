WITH latest AS (
    SELECT * FROM user_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
SELECT *, 'kept' AS action FROM dst_users ANTI JOIN latest USING (id)
UNION ALL
SELECT c.id, d.username, c.email, d.password, d.full_name, c.phone, c.status, d.age, d.created_at,
    c.updated_at, if(d.id IS NULL, 'inserted', 'updated')
FROM latest c LEFT JOIN dst_users d ON d.id = c.id
