SELECT id, username, email, age FROM src_users WHERE created_at > TIMESTAMP '2023-01-01'
