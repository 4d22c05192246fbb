SELECT row_number() OVER (ORDER BY id)::INTEGER AS position, id, username, email, full_name, status
FROM src_users
QUALIFY position <= 5
