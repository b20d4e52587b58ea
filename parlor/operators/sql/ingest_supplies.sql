-- create_supply requests: name then unit required; amounts default to 0 and keep 4 decimals.
WITH r AS (SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'create_supply'),
v AS (
  SELECT *,
         CASE WHEN coalesce(json_type(body, '$.name'), 'NULL') = 'NULL' THEN 'MISSING_NAME'
              WHEN coalesce(json_type(body, '$.unit'), 'NULL') = 'NULL' THEN 'MISSING_UNIT' END AS reason
  FROM r
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN target_id END AS supply_id,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.name') END AS name,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.sku') END AS sku,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.category') END AS category,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.unit') END AS unit,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.brand') END AS brand,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN json_type(body, '$.costPerUnit') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.costPerUnit') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) END AS cost_per_unit,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN json_type(body, '$.stockOnHand') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.stockOnHand') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) END AS stock_on_hand,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN json_type(body, '$.reorderLevel') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.reorderLevel') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) END AS reorder_level,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(CASE WHEN json_type(body, '$.reorderQty') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(body, '$.reorderQty') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) END AS reorder_qty,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.note') END AS note,
       CASE WHEN reason IS NULL THEN true END AS is_active
FROM v
