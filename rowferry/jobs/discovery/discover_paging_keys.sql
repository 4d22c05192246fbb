WITH catalogued AS (
    SELECT db_name, table_name, map(list(ordinal_position), list(column_name)) AS names
    FROM catalog_columns
    GROUP BY db_name, table_name
), resolved AS (
    SELECT *, list_transform(key_positions, lambda place: names[place]) AS key_names
    FROM catalog_indexes JOIN catalogued USING (db_name, table_name)
), chosen AS (
    SELECT * FROM resolved
    WHERE (is_primary OR is_unique) AND len(key_names) > 0
        AND list_count(key_names) = len(key_names)
    QUALIFY row_number() OVER (
        PARTITION BY db_name, table_name ORDER BY is_primary DESC, index_id
    ) = 1
)
SELECT db_name, table_name,
    CASE WHEN is_primary THEN 'primary' WHEN is_unique THEN 'unique' ELSE 'none' END AS key_source,
    index_id, array_to_string(key_names, ',') AS key_columns
FROM catalogued LEFT JOIN chosen USING (db_name, table_name)
