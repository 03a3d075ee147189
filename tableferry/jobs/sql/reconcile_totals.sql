-- Control totals per company on both sides of the sync.
WITH sides AS (
    SELECT true AS is_source, location_id AS id, company_id, site_code, location_name, status, monthly_rent, updated_at
    FROM source_locations
    UNION ALL
    SELECT false, * FROM dim_locations
),
paired AS (
    SELECT *, count(*) OVER (
        PARTITION BY id, company_id, site_code, location_name, status, monthly_rent, updated_at
    ) = 2 AS on_both_sides
    FROM sides
)
SELECT company_id, count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS dest_rows,
    coalesce(sum(monthly_rent) FILTER (is_source), 0) AS source_rent,
    coalesce(sum(monthly_rent) FILTER (NOT is_source), 0) AS dest_rent,
    bool_and(on_both_sides) AS in_sync
FROM paired
GROUP BY company_id
