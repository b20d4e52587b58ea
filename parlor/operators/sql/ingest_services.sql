-- create_service requests: name and category required, duration above 0, amounts not negative.
WITH r AS (SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'create_service'),
f AS (
  SELECT *,
         json_type(body, '$.durationMin') AS td, json_type(body, '$.price') AS tp,
         json_type(body, '$.supplyCharge') AS ts,
         TRY_CAST(json_extract_string(body, '$.durationMin') AS DECIMAL(30,10)) AS d,
         TRY_CAST(json_extract_string(body, '$.price') AS DECIMAL(30,10)) AS p,
         TRY_CAST(json_extract_string(body, '$.supplyCharge') AS DECIMAL(30,10)) AS sc
  FROM r
), v AS (
  SELECT *,
         CASE WHEN trim(coalesce(json_extract_string(body, '$.name'), '')) = '' THEN 'MISSING_NAME'
              WHEN trim(coalesce(json_extract_string(body, '$.category'), '')) = '' THEN 'MISSING_CATEGORY'
              WHEN td IS NOT NULL AND td <> 'NULL' AND (td NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR d <= 0) THEN 'INVALID_DURATION'
              WHEN tp IS NOT NULL AND tp <> 'NULL' AND (tp NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR p < 0) THEN 'INVALID_PRICE'
              WHEN ts IS NOT NULL AND ts <> 'NULL' AND (ts NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR sc < 0) THEN 'INVALID_SUPPLY_CHARGE'
         END AS reason
  FROM f
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN target_id END AS service_id,
       CASE WHEN reason IS NULL THEN trim(json_extract_string(body, '$.name')) END AS name,
       CASE WHEN reason IS NULL THEN trim(json_extract_string(body, '$.category')) END AS category,
       CASE WHEN reason IS NULL THEN CAST(coalesce(CASE WHEN td IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN trunc(d) END, 30) AS INTEGER) END AS duration_min,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN tp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN p END, 0), 2) AS DECIMAL(12,2)) END AS price,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN ts IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN sc END, 0), 2) AS DECIMAL(12,2)) END AS supply_charge,
       CASE WHEN reason IS NULL THEN nullif(trim(json_extract_string(body, '$.description')), '') END AS description,
       CASE WHEN reason IS NULL THEN true END AS is_active
FROM v
