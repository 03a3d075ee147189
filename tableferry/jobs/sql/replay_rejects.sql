-- The rows that a sync and the replay of its rejects leave, and the changes still in quarantine.
WITH changes AS (
    SELECT DISTINCT lsn, op, location_id, status, monthly_rent, capacity
    FROM location_changes
    WHERE op = 'delete' OR status IS DISTINCT FROM 'draft'
), latest AS (
    SELECT * FROM changes
    WHERE op = 'delete' OR monthly_rent IS NOT NULL
    QUALIFY lsn = max(lsn) OVER (PARTITION BY location_id)
)
SELECT lsn, location_id, CASE WHEN capacity <> 0 THEN 'loaded' ELSE 'replayed' END AS outcome, status,
       monthly_rent::DOUBLE / coalesce(nullif(capacity, 0), 1) AS rent_per_seat
FROM latest WHERE op <> 'delete'
UNION ALL
SELECT lsn, location_id, 'rejected', status, NULL FROM changes WHERE op <> 'delete' AND monthly_rent IS NULL
