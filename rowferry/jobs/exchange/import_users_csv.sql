WITH split AS (
    SELECT file_id, line_no, regexp_extract(
        line || ',',
        '^' || repeat('("(?:[^"]|"")*"|[^",\r\n]*),', 6) || '$',
        ['a', 'b', 'c', 'd', 'e', 'f']
    ) AS raw
    FROM user_csv_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT file_id, line_no, list_transform(
        [raw.a, raw.b, raw.c, raw.d, raw.e, raw.f],
        lambda text: if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)
    ) AS f
    FROM split
), good AS (
    SELECT file_id, line_no, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS username, f[3] AS email,
        nullif(f[4], '') AS full_name, TRY_CAST(f[5] AS INTEGER) AS age,
        try_strptime(f[6], '%Y-%m-%d %H:%M:%S') AS updated_at
    FROM unquoted
    WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND length(f[2]) BETWEEN 1 AND 50
        AND length(f[3]) BETWEEN 1 AND 100 AND length(f[4]) <= 100
        AND regexp_full_match(f[5], '[0-9]{0,9}') AND year(updated_at) > 0
        AND strftime(updated_at, '%Y-%m-%d %H:%M:%S') = f[6]
)
SELECT * EXCLUDE (file_id, line_no)
FROM good
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
