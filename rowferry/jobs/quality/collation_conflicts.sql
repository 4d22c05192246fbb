SELECT column_name, min(row_no) AS first_row_no, arg_min(text, row_no) AS first_value,
    count(DISTINCT text) AS spellings, count(*) AS row_count
FROM (SELECT row_no, name, email FROM legacy_users) UNPIVOT (text FOR column_name IN (name, email))
GROUP BY column_name, rtrim(lower(strip_accents(text)), ' ')
HAVING spellings > 1
