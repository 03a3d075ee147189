-- The companies whose text values all convert to their types.
WITH raw AS (
    SELECT company_id, company_name,
        regexp_replace(COLUMNS(* EXCLUDE (company_id, company_name)), '^[[:space:]]+|[[:space:]]+$', '', 'g')
    FROM source_companies
),
parts AS (
    SELECT *, regexp_extract(
        signed_up_at,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['moment', 'sign', 'hours', 'minutes']
    ) AS stamp
    FROM raw
),
typed AS (
    SELECT company_id AS id,
        CASE WHEN company_uuid SIMILAR TO '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'
            THEN lower(company_uuid) END AS company_uuid,
        company_name,
        CASE WHEN employees SIMILAR TO '[+-]?\d+' THEN TRY_CAST(employees AS INTEGER) END AS employees,
        CASE WHEN revenue SIMILAR TO '[+-]?\d+(\.\d+)?' THEN TRY_CAST(revenue AS DECIMAL(12, 2)) END AS revenue,
        CASE WHEN lower(is_active) IN ('true', 't', 'yes', 'on', '1') THEN true
            WHEN lower(is_active) IN ('false', 'f', 'no', 'off', '0') THEN false END AS is_active,
        CASE WHEN founded_on SIMILAR TO '\d{4}-\d\d-\d\d' AND founded_on NOT LIKE '0000%'
            THEN TRY_CAST(founded_on AS DATE) END AS founded_on,
        CASE WHEN stamp.moment NOT LIKE '0000%' THEN TRY_CAST(stamp.moment AS TIMESTAMP) - to_minutes(coalesce(
            60 * TRY_CAST(stamp.sign || stamp.hours AS INTEGER) + TRY_CAST(stamp.sign || stamp.minutes AS INTEGER), 0
        )) END AS signed_up_at
    FROM parts
)
SELECT typed.*
FROM typed JOIN raw ON raw.company_id = typed.id
WHERE (typed.company_uuid IS NULL) = (raw.company_uuid IS NULL)
    AND (typed.employees IS NULL) = (raw.employees IS NULL)
    AND (typed.revenue IS NULL) = (raw.revenue IS NULL)
    AND (typed.is_active IS NULL) = (raw.is_active IS NULL)
    AND (typed.founded_on IS NULL) = (raw.founded_on IS NULL)
    AND (typed.signed_up_at IS NULL) = (raw.signed_up_at IS NULL)
