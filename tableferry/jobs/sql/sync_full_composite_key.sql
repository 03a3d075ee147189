-- The winning row of each stock key over all snapshots.
SELECT location_id, sku, quantity, unit_cost, counted_at, extract_date
FROM stock_extracts
WHERE location_id IS NOT NULL AND sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, sku
    ORDER BY extract_date DESC, counted_at DESC NULLS LAST, quantity DESC NULLS LAST, unit_cost DESC NULLS LAST
) = 1
