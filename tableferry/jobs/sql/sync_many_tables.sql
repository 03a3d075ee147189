-- What each request of the list reads and leaves behind, when the list is run twice.
WITH requests (request_no, table_name, rows_read, rows_written, appends) AS (
    SELECT 1, 'source_companies', count(*), count(*), false FROM source_companies
    UNION ALL SELECT 2, NULL, 0, 0, true
    UNION ALL SELECT 3, 'orders', count(*), count(DISTINCT o_orderkey), false FROM orders
    UNION ALL SELECT 4, 'lineitem', count(*), count(*), true FROM lineitem
    UNION ALL SELECT 5, 'conversations', count(*), count(DISTINCT (conv_id, turn)) FILTER (turn IS NOT NULL), false
    FROM conversations
),
written AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS dest_columns
    FROM information_schema.columns
    WHERE column_name <> 'o_orderpriority'
    GROUP BY table_name
)
SELECT round_no, request_no, 'public-' || table_name AS stream,
    if(table_name IS NULL, 'failed', 'completed') AS status, rows_read,
    rows_written * if(appends, round_no, 1) AS dest_rows, dest_columns
FROM (SELECT *, unnest([1, 2]) AS round_no FROM requests) LEFT JOIN written USING (table_name)
