-- create_staff requests: names, a known role, a valid unused phone (the first claim wins); id = digits.
WITH r AS (SELECT DISTINCT request_id, requested_at, body FROM api_requests WHERE kind = 'create_staff'),
d AS (SELECT *, regexp_replace(coalesce(json_extract_string(body, '$.phone'), ''), '[^0-9]', '', 'g') AS raw FROM r),
v AS (
  SELECT *, CASE WHEN length(raw) = 11 AND starts_with(raw, '1') THEN substr(raw, 2) ELSE raw END AS digits,
         trim(coalesce(json_extract_string(body, '$.firstName'), '')) = ''
           OR trim(coalesce(json_extract_string(body, '$.lastName'), '')) = '' AS bad_name,
         json_exists(body, '$.role') AND coalesce(json_extract_string(body, '$.role'), '')
           NOT IN ('OWNER', 'MANAGER', 'RECEPTIONIST', 'TECHNICIAN', 'STAFF') AS bad_role
  FROM d
), t AS (SELECT v.*, digits IN (SELECT id FROM staff) AS taken FROM v),
claims AS (
  SELECT digits, min({'t': requested_at, 'r': request_id}) AS claim FROM t
  WHERE NOT bad_name AND NOT bad_role AND length(digits) = 10 AND NOT taken GROUP BY 1
), w AS (
  SELECT t.*, CASE WHEN bad_name THEN 'MISSING_NAME' WHEN bad_role THEN 'INVALID_ROLE'
                   WHEN digits = '' THEN 'MISSING_PHONE' WHEN length(digits) <> 10 THEN 'INVALID_PHONE'
                   WHEN taken OR c.claim < {'t': requested_at, 'r': request_id} THEN 'DUPLICATE_PHONE' END AS reason
  FROM t LEFT JOIN claims c USING (digits)
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN digits END AS staff_id,
       CASE WHEN reason IS NULL THEN trim(json_extract_string(body, '$.firstName')) END AS first_name,
       CASE WHEN reason IS NULL THEN trim(json_extract_string(body, '$.lastName')) END AS last_name,
       CASE WHEN reason IS NULL THEN nullif(trim(json_extract_string(body, '$.email')), '') END AS email,
       CASE WHEN reason IS NULL THEN '(' || substr(digits, 1, 3) || ') ' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4) END AS phone,
       CASE WHEN reason IS NULL THEN digits END AS phone_digits,
       CASE WHEN reason IS NULL THEN CASE WHEN json_exists(body, '$.role') THEN json_extract_string(body, '$.role') ELSE 'STAFF' END END AS role,
       CASE WHEN reason IS NULL THEN CASE WHEN json_exists(body, '$.color') THEN json_extract_string(body, '$.color') ELSE '#8B5CF6' END END AS color,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN json_type(body, '$.commissionRate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.commissionRate') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(5,2)) END AS commission_rate,
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(body, '$.availability') = 'ARRAY'
            THEN CAST(json_extract(body, '$.availability') AS VARCHAR) ELSE '[]' END END AS availability,
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(body, '$.availableServiceCategories') = 'ARRAY'
            THEN CAST(json_extract(body, '$.availableServiceCategories') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END END AS available_service_categories,
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(body, '$.isActive') = 'BOOLEAN'
            THEN CAST(json_extract_string(body, '$.isActive') AS BOOLEAN) END, true) END AS is_active
FROM w
