-- create_customer requests: a present, valid phone not used before (the first claim wins) and names.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'create_customer'),
d AS (SELECT *, regexp_replace(coalesce(json_extract_string(body, '$.phone'), ''), '[^0-9]', '', 'g') AS raw FROM r),
v AS (
  SELECT *,
         CASE WHEN length(raw) = 11 AND starts_with(raw, '1') THEN substr(raw, 2) ELSE raw END AS digits,
         trim(coalesce(json_extract_string(body, '$.firstName'), '')) = ''
           OR trim(coalesce(json_extract_string(body, '$.lastName'), '')) = '' AS bad_name
  FROM d
), t AS (
  SELECT v.*, digits IN (SELECT phone_digits FROM customers WHERE phone_digits IS NOT NULL) AS taken FROM v
), claims AS (
  SELECT digits, min({'t': requested_at, 'r': request_id}) AS claim FROM t
  WHERE length(digits) = 10 AND NOT taken AND NOT bad_name GROUP BY 1
), w AS (
  SELECT t.*, CASE WHEN digits = '' THEN 'MISSING_PHONE'
                   WHEN length(digits) <> 10 THEN 'INVALID_PHONE'
                   WHEN taken OR (c.claim IS NOT NULL AND c.claim < {'t': requested_at, 'r': request_id}) THEN 'DUPLICATE_PHONE'
                   WHEN bad_name THEN 'MISSING_NAME' END AS reason
  FROM t LEFT JOIN claims c USING (digits)
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN target_id END AS customer_id,
       CASE WHEN reason IS NULL THEN nullif(trim(json_extract_string(body, '$.firstName')), '') END AS first_name,
       CASE WHEN reason IS NULL THEN nullif(trim(json_extract_string(body, '$.lastName')), '') END AS last_name,
       CASE WHEN reason IS NULL THEN '(' || substr(digits, 1, 3) || ') ' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4) END AS phone,
       CASE WHEN reason IS NULL THEN digits END AS phone_digits,
       CASE WHEN reason IS NULL THEN nullif(trim(json_extract_string(body, '$.email')), '') END AS email,
       CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.birthday') AS DATE) END AS birthday,
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(body, '$.loyaltyPoints') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.loyaltyPoints') AS INTEGER) END, 0) END AS loyalty_points,
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(body, '$.visitCount') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(body, '$.visitCount') AS INTEGER) END, 0) END AS visit_count,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN json_type(body, '$.totalSpent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.totalSpent') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(12,2)) END AS total_spent,
       CASE WHEN reason IS NULL THEN coalesce(CASE WHEN json_type(body, '$.isActive') = 'BOOLEAN'
            THEN CAST(json_extract_string(body, '$.isActive') AS BOOLEAN) END, true) END AS is_active
FROM w
