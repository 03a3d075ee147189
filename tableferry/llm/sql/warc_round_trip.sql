-- The record that each page reads back as: a response, or a revisit of the first page with its payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 100 AND page_id <> original AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM records
