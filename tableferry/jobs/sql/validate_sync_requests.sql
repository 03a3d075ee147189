-- Every request with its resolved options and the verdict on it.
WITH spelled AS (
    SELECT job_id, dest_schema, dest_table, hard_delete, upper(replace(replication_method, 'ß', 'SS')) AS method,
        lower(regexp_replace(COLUMNS('^(source_type|dest_type|emit_method)$'), '^[[:space:]]+|[[:space:]]+$', '', 'g'))
    FROM sync_requests
),
resolved AS (
    SELECT *, [
        CASE WHEN name IN ('postgresql', 'pg', 'pgvector', 'redshift') THEN 'postgres'
            WHEN name = 'sqlserver' THEN 'mssql' ELSE name END
        FOR name IN [
            regexp_replace(coalesce(nullif(given, ''), 'postgres'), '^(source-)?(target-)?(destination-)?', '')
            FOR given IN [source_type, dest_type]
        ]
    ] AS connectors
    FROM spelled
)
SELECT job_id, connectors[1] AS source_connector, connectors[2] AS dest_connector, method,
    CASE WHEN connectors[1] <> 'postgres' THEN 'bad_source_type'
        WHEN connectors[2] <> 'postgres' THEN 'bad_dest_type'
        WHEN method = 'INCREMENTAL' THEN 'incremental'
        WHEN method NOT IN ('FULL_TABLE', 'LOG_BASED') THEN 'bad_method'
        ELSE 'accepted' END AS verdict,
    CASE WHEN emit_method = 'upsert' THEN 'upsert'
        WHEN emit_method IN ('replace', 'overwrite') THEN 'overwrite'
        ELSE 'append-only' END AS load_method,
    coalesce(dest_schema, 'public') || '.' || dest_table AS destination,
    coalesce(hard_delete, false) AS hard_delete
FROM resolved
