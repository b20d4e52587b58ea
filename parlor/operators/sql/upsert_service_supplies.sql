-- Bill of materials: the last accepted upsert per (service, supply); creation time of the first.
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
              THEN CAST(json_extract_string(body, '$.wastePct') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(8,4)) AS waste,
         json_extract_string(body, '$.note') AS note
  FROM r
), ok AS (SELECT * FROM v WHERE sid IN (SELECT id FROM services) AND pid IN (SELECT id FROM supplies)),
last AS (
  SELECT *, row_number() OVER (PARTITION BY sid, pid ORDER BY requested_at DESC, request_id DESC) AS k,
         min(requested_at) OVER (PARTITION BY sid, pid) AS first_at
  FROM ok
)
SELECT sid AS service_id, pid AS supply_id, qty AS qty_per_service, waste AS waste_pct, note,
       first_at AS created_at, requested_at AS updated_at
FROM last WHERE k = 1
