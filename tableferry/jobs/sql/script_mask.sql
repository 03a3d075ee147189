-- The locations with masked e-mail addresses and names.
WITH cleaned AS (
    SELECT *, nullif(translate(
        regexp_replace(contact_email, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS email
    FROM source_locations
)
SELECT location_id AS id, company_id, sha256(email) AS email_hash,
    CASE WHEN contains(email, '@') THEN string_split(email, '@')[-1] END AS email_domain,
    left(location_name, 1) AS name_initial
FROM cleaned
