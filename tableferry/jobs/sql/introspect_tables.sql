-- The native columns of every requested destination.
WITH destinations AS (
    SELECT DISTINCT dest_connection_id AS connection_id, coalesce(dest_schema, 'public') AS table_schema,
        dest_table AS table_name
    FROM sync_requests
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY connection_id, table_schema, table_name ORDER BY ordinal_position, column_name
    ) AS place
    FROM db_columns
)
SELECT connection_id, table_schema, table_name, CAST(coalesce(place, 0) AS INTEGER) AS column_no,
    place IS NOT NULL AS found, column_name, data_type, udt_name, is_nullable = 'YES' AS is_nullable,
    CASE WHEN place IS NOT NULL THEN column_default IS NOT NULL END AS has_default,
    is_identity = 'YES' AS is_identity, nullif(identity_generation, '') AS identity_generation,
    character_maximum_length, numeric_precision, numeric_scale
FROM destinations LEFT JOIN numbered USING (connection_id, table_schema, table_name)
