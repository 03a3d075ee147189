-- The depth and root of every location that is not on or below a cycle.
WITH RECURSIVE placed AS (
    SELECT location_id, 0 AS wave, location_id AS root_id
    FROM source_locations
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT location_id FROM source_locations)
    UNION ALL
    SELECT child.location_id, wave + 1, root_id
    FROM placed JOIN source_locations child ON child.parent_id = placed.location_id
)
SELECT location_id, wave, root_id, wave IS NULL AS blocked
FROM source_locations LEFT JOIN placed USING (location_id)
