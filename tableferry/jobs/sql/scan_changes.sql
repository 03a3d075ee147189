-- Each change above the destination's bookmark.
SELECT DISTINCT * EXCLUDE (_sdc_extracted_at, _sdc_deleted_at)
FROM location_changes
WHERE lsn > ALL (SELECT lsn FROM location_changes WHERE committed_at < TIMESTAMP '2025-03-08')
