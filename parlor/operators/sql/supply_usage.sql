-- Supply use of completed services in 2024 from the bill of materials the requests leave.
WITH supplies AS (
  SELECT DISTINCT target_id AS id FROM api_requests
  WHERE kind = 'create_supply' AND coalesce(json_type(body, '$.name'), 'NULL') <> 'NULL'
    AND coalesce(json_type(body, '$.unit'), 'NULL') <> 'NULL'
), r AS (SELECT DISTINCT request_id, requested_at, body FROM api_requests WHERE kind = 'upsert_service_supply'),
v AS (
  SELECT *, json_extract_string(body, '$.serviceId') AS sid, json_extract_string(body, '$.supplyId') AS pid,
         CAST(round(coalesce(CASE WHEN json_type(body, '$.qtyPerService') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(body, '$.qtyPerService') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) AS qty,
         CAST(round(coalesce(CASE WHEN json_type(body, '$.wastePct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(body, '$.wastePct') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(8,4)) AS waste
  FROM r
), bom AS (
  SELECT sid, pid, arg_max(qty, (requested_at, request_id)) AS qty, arg_max(waste, (requested_at, request_id)) AS waste
  FROM v WHERE sid IN (SELECT id FROM services) AND pid IN (SELECT id FROM supplies)
  GROUP BY 1, 2
), counts AS (
  SELECT l.service_id, count(*) AS n
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND a.status = 'COMPLETED'
    AND coalesce(l.status, '') <> 'CANCELED' AND l.service_id IS NOT NULL
  GROUP BY 1
)
SELECT bom.pid AS supply_id,
       CAST(sum(CAST(counts.n AS DECIMAL(12,0)) * bom.qty * (1 + bom.waste)) AS DECIMAL(24,8)) AS used_qty
FROM bom JOIN counts ON counts.service_id = bom.sid
GROUP BY 1
