-- The live locations at the start of each audit day.
SELECT as_of, location_id, lsn, company_id, location_name, status, monthly_rent
FROM (SELECT unnest(CAST(['2025-03-05', '2025-03-12', '2025-03-19', '2025-03-26'] AS TIMESTAMP[])) AS as_of)
JOIN location_changes ON committed_at < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, location_id ORDER BY lsn DESC) = 1 AND op <> 'delete'
