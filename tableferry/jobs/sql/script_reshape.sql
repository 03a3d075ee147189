-- The locations with flattened, nested and computed columns.
SELECT location_id AS id, address.city AS city, address.postcode AS postcode,
    {'capacity': capacity, 'opened_on': opened_on} AS terms,
    list_sort(list_distinct(coalesce(tags, []))) AS tag_list,
    CAST(updated_at AS DATE) - opened_on AS days_open, monthly_rent AS rent, updated_at AS changed_at
FROM source_locations
