-- The changes between successive stock snapshots.
WITH snapshots AS (
    SELECT extract_date, location_id, sku, {'quantity': quantity, 'cost': unit_cost, 'at': counted_at} AS content
    FROM stock_extracts
    WHERE location_id IS NOT NULL AND sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY extract_date, location_id, sku
        ORDER BY counted_at DESC NULLS LAST, quantity DESC NULLS LAST, unit_cost DESC NULLS LAST
    ) = 1
),
calendar AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM stock_extracts)
),
earlier AS (
    SELECT next_date AS extract_date, location_id, sku, content AS old_content
    FROM snapshots JOIN calendar USING (extract_date)
    WHERE next_date IS NOT NULL
)
SELECT extract_date, location_id, sku,
    CASE WHEN old_content IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete' ELSE 'update' END AS op,
    content.quantity AS quantity, content.cost AS unit_cost, content['at'] AS counted_at
FROM snapshots FULL JOIN earlier USING (extract_date, location_id, sku)
WHERE content IS DISTINCT FROM old_content
