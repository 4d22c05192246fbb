WITH cells AS (
    SELECT * FROM (SELECT DISTINCT * FROM user_changes)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (username, email, password, full_name, phone))
), rules(column_name, length_limit, required) AS (
    VALUES ('username', 50, true), ('email', 100, true), ('password', 255, true),
        ('full_name', 100, false), ('phone', 20, false)
)
SELECT column_name, length_limit, count(seq) - count(text) AS null_rows,
    count(*) FILTER (length(text) > length_limit) AS too_long_rows,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x7f]')) AS non_ascii_rows,
    CAST(max(length(text)) AS INTEGER) AS max_length,
    CAST(max(strlen(text)) AS INTEGER) AS max_bytes,
    too_long_rows = 0 AND NOT (required AND null_rows > 0) AS fits
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY column_name, length_limit, required
