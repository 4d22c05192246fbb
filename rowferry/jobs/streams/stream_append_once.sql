SELECT DISTINCT * FROM user_changes
