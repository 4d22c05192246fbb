WITH checked AS (
    SELECT row_no, id, CASE
        WHEN id IS NULL THEN ['null_in_required', 'id']
        WHEN name IS NULL THEN ['null_in_required', 'name']
        WHEN email IS NULL THEN ['null_in_required', 'email']
        WHEN length(name) > 50 THEN ['too_long', 'name']
        WHEN length(email) > 100 THEN ['too_long', 'email']
        WHEN NOT regexp_full_match(age, '[0-9]{1,9}') THEN ['bad_cast', 'age']
    END AS fault
    FROM legacy_users
), keyed AS (
    SELECT row_no, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN row_no > min(row_no) FILTER (fault IS NULL) OVER (PARTITION BY id)
            THEN ['duplicate_key', 'id']
    END AS verdict
    FROM checked
)
SELECT row_no, verdict[1] AS reason, verdict[2] AS column_name FROM keyed
