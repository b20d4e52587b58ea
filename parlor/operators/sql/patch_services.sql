-- Catalog edits: checks on the fields present; absent fields keep; null prices give 0; descriptions never clear.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'patch_service'),
v AS (
  SELECT r.*, {'t': requested_at, 'r': request_id} AS o,
         json_type(body, '$.durationMin') AS td, json_type(body, '$.price') AS tp, json_type(body, '$.supplyCharge') AS ts,
         TRY_CAST(json_extract_string(body, '$.durationMin') AS DECIMAL(30,10)) AS d,
         TRY_CAST(json_extract_string(body, '$.price') AS DECIMAL(30,10)) AS p,
         TRY_CAST(json_extract_string(body, '$.supplyCharge') AS DECIMAL(30,10)) AS sc
  FROM r WHERE target_id IN (SELECT id FROM services)
), ok AS (
  SELECT * FROM v
  WHERE NOT (json_exists(body, '$.name') AND trim(coalesce(json_extract_string(body, '$.name'), '')) = '')
    AND NOT (json_exists(body, '$.category') AND trim(coalesce(json_extract_string(body, '$.category'), '')) = '')
    AND NOT (td IS NOT NULL AND td <> 'NULL' AND (td NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR d <= 0))
    AND NOT (tp IS NOT NULL AND tp <> 'NULL' AND (tp NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR p < 0))
    AND NOT (ts IS NOT NULL AND ts <> 'NULL' AND (ts NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR sc < 0))
    AND NOT (json_exists(body, '$.isActive') AND coalesce(json_type(body, '$.isActive'), '') <> 'BOOLEAN')
), last AS (
  SELECT target_id, arg_max(request_id, o) AS request_id,
         arg_max(trim(json_extract_string(body, '$.name')), o) FILTER (WHERE json_exists(body, '$.name')) AS name,
         arg_max(trim(json_extract_string(body, '$.category')), o) FILTER (WHERE json_exists(body, '$.category')) AS category,
         arg_max(CAST(trunc(d) AS INTEGER), o) FILTER (WHERE td IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS duration_min,
         arg_max(CAST(round(coalesce(p, 0), 2) AS DECIMAL(12,2)), o) FILTER (WHERE json_exists(body, '$.price')) AS price,
         arg_max(CAST(round(coalesce(sc, 0), 2) AS DECIMAL(12,2)), o) FILTER (WHERE json_exists(body, '$.supplyCharge')) AS supply_charge,
         arg_max(trim(json_extract_string(body, '$.description')), o)
           FILTER (WHERE coalesce(json_extract_string(body, '$.description'), '') <> '') AS description,
         arg_max(CAST(json_extract_string(body, '$.isActive') AS BOOLEAN), o) FILTER (WHERE json_exists(body, '$.isActive')) AS is_active
  FROM ok GROUP BY 1
)
SELECT l.request_id, true AS accepted, CAST(NULL AS VARCHAR) AS reason, s.id AS service_id,
       coalesce(l.name, s.name) AS name, coalesce(l.category, s.category) AS category,
       coalesce(l.duration_min, s.duration_min) AS duration_min, coalesce(l.price, s.price) AS price,
       coalesce(l.supply_charge, s.supply_charge) AS supply_charge, coalesce(l.description, s.description) AS description,
       coalesce(l.is_active, s.is_active) AS is_active
FROM last l JOIN services s ON s.id = l.target_id
