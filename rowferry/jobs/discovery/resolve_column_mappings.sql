WITH documents AS (
    SELECT job_id, CASE WHEN json_valid(body) THEN body END AS body FROM job_files
), parameters AS (
    SELECT job_id, 'reader' AS side, body -> '$.job.content[0].reader.parameter' AS p FROM documents
    UNION ALL
    SELECT job_id, 'writer', body -> '$.job.content[0].writer.parameter' FROM documents
), catalogued AS (
    SELECT db_name, table_name, list(column_name ORDER BY ordinal_position) AS known
    FROM catalog_columns
    GROUP BY db_name, table_name
), named AS (
    SELECT job_id, side, p ->> 'table' AS table_name, p ->> 'selectSql' AS query,
        coalesce(p ->> 'database', p ->> 'service', p ->> 'serviceName') AS db_name,
        p ->> '$.columns[*]' AS listed
    FROM parameters
), sides AS (
    SELECT *, if(len(listed) > 0 AND NOT list_contains(listed, '*'), listed, known) AS names
    FROM named LEFT JOIN catalogued USING (db_name, table_name)
)
SELECT job_id,
    CASE WHEN (r.db_name || r.table_name || w.db_name || w.table_name) IS NULL THEN 'unreadable'
        WHEN r.query <> '' THEN 'query'
        WHEN r.known IS NULL OR w.known IS NULL THEN 'unknown_table'
        WHEN len(r.names) <> len(w.names) THEN 'width_mismatch'
        ELSE 'ok' END AS status,
    if(status IN ('ok', 'width_mismatch'), array_to_string(r.names, ','), NULL) AS source_columns,
    if(status IN ('ok', 'width_mismatch'), array_to_string(w.names, ','), NULL) AS target_columns,
    CASE WHEN status = 'ok' THEN len(
        list_filter(list_zip(r.names, w.names), lambda pair: lower(pair[1]) <> lower(pair[2]))
    )::INTEGER END AS renamed
FROM sides r JOIN sides w USING (job_id)
WHERE r.side = 'reader' AND w.side = 'writer'
