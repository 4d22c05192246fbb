SELECT id, name AS username, email, CAST(age AS INTEGER) AS age
FROM legacy_users
WHERE id > 0 AND length(name) <= 50 AND length(email) <= 100
    AND (age IS NULL OR regexp_full_match(age, '[0-9]{1,9}'))
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
