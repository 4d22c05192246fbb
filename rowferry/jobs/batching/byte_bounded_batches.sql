WITH widths AS (
    SELECT doc_id,
        20 + 8 * list_count([doc_id, n_chars]) + strlen(concat(text, lang, source)) AS row_bytes
    FROM documents
), summed AS (
    SELECT *, CAST(sum(row_bytes) OVER (ORDER BY doc_id) - row_bytes AS BIGINT) AS bytes_before
    FROM widths
)
SELECT *, bytes_before // 3355443 + 1 AS batch_id FROM summed
