-- The versions of each location's company, status and rent.
WITH boundaries AS (
    SELECT *, {'company': company_id, 'status': status, 'rent': monthly_rent} AS tracked
    FROM (SELECT DISTINCT ON (lsn) * FROM location_changes)
    WINDOW by_key AS (PARTITION BY location_id ORDER BY lsn)
    QUALIFY op = 'delete' OR coalesce(lag(op) OVER by_key, 'delete') = 'delete'
        OR tracked IS DISTINCT FROM lag(tracked) OVER by_key
)
SELECT location_id, lsn AS from_lsn, lead(lsn) OVER by_key AS to_lsn,
    count(*) FILTER (op <> 'delete') OVER by_key AS version_no,
    committed_at AS valid_from, lead(committed_at) OVER by_key AS valid_to,
    lead(lsn) OVER by_key IS NULL AS is_current, company_id, status, monthly_rent
FROM boundaries
WINDOW by_key AS (PARTITION BY location_id ORDER BY lsn)
QUALIFY op <> 'delete'
