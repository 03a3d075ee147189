-- Null, repeated and conflicting stock keys per snapshot.
WITH keys AS (
    SELECT extract_date, location_id IS NOT NULL AND sku IS NOT NULL AS usable, count(*) AS copies,
        count(DISTINCT (quantity, unit_cost, counted_at)) AS versions
    FROM stock_extracts
    GROUP BY extract_date, location_id, sku
)
SELECT extract_date, CAST(sum(copies) AS BIGINT) AS row_count,
    CAST(sum(if(usable, 0, copies)) AS BIGINT) AS null_key_rows,
    count(*) FILTER (usable) AS distinct_keys, count(*) FILTER (usable AND copies > 1) AS repeated_keys,
    count(*) FILTER (usable AND versions > 1) AS conflicting_keys, max(if(usable, copies, 0)) AS max_rows_per_key,
    bool_and(usable AND versions = 1) AS is_safe
FROM keys
GROUP BY extract_date
