WITH widths AS (
    SELECT 'documents' AS table_name,
        20 + 8 * list_count([doc_id, n_chars]) + strlen(concat(text, lang, source)) AS bytes
    FROM documents
    UNION ALL
    SELECT 'src_users', 20 + 8 * (list_count([id, status, age]) + 2)
        + strlen(concat(username, email, password, full_name, phone))
    FROM src_users
    UNION ALL
    SELECT 'legacy_users', 20 + 8 * (list_count([row_no, id]) + list_count([joined_on, seen_at]))
        + strlen(concat(name, email, age)) + coalesce(octet_length(note), 0)
    FROM legacy_users
), shapes(table_name, column_count) AS (
    VALUES ('documents', 5), ('src_users', 10), ('legacy_users', 8)
)
SELECT table_name, column_count, max(bytes) AS widest_row_bytes,
    count(*) FILTER (bytes > 3355443) AS oversized_rows,
    least(3355443 // (100 * column_count + 20), 65535 // column_count)::BIGINT AS assumed_rows,
    least(3355443 // max(bytes), 65535 // column_count) AS safe_rows
FROM shapes LEFT JOIN widths USING (table_name)
GROUP BY table_name, column_count
