-- The columns that each update of a live row changed.
WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY lsn) AS place
    FROM (SELECT DISTINCT ON (lsn) * FROM location_changes)
),
compared AS (
    SELECT n.lsn, n.location_id, o.lsn AS previous_lsn, [name FOR name IN [
        if(n.company_id IS DISTINCT FROM o.company_id, 'company_id', NULL),
        if(n.parent_id IS DISTINCT FROM o.parent_id, 'parent_id', NULL),
        if(n.site_code IS DISTINCT FROM o.site_code, 'site_code', NULL),
        if(n.location_name IS DISTINCT FROM o.location_name, 'location_name', NULL),
        if(n.status IS DISTINCT FROM o.status, 'status', NULL),
        if(n.contact_email IS DISTINCT FROM o.contact_email, 'contact_email', NULL),
        if(n.capacity IS DISTINCT FROM o.capacity, 'capacity', NULL),
        if(n.monthly_rent IS DISTINCT FROM o.monthly_rent, 'monthly_rent', NULL),
        if(n.latitude IS DISTINCT FROM o.latitude, 'latitude', NULL),
        if(n.opened_on IS DISTINCT FROM o.opened_on, 'opened_on', NULL),
        if(n.tags IS DISTINCT FROM o.tags, 'tags', NULL),
        if(n.address IS DISTINCT FROM o.address, 'address', NULL),
        if(n.attrs_json IS DISTINCT FROM o.attrs_json, 'attrs_json', NULL),
        if(n.notes IS DISTINCT FROM o.notes, 'notes', NULL)
    ] IF name IS NOT NULL] AS changed
    FROM changes n JOIN changes o ON n.location_id = o.location_id AND n.place = o.place + 1
    WHERE n.op = 'update' AND o.op <> 'delete'
)
SELECT *,
    list_has_any(changed, ['company_id', 'site_code', 'location_name', 'status', 'monthly_rent']) AS affects_destination
FROM compared
