-- Supplies after create_supply and patch_supply requests: present non-null fields overwrite in order.
WITH created AS (
  SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests
  WHERE kind = 'create_supply' AND coalesce(json_type(body, '$.name'), 'NULL') <> 'NULL'
    AND coalesce(json_type(body, '$.unit'), 'NULL') <> 'NULL'
), base AS (
  SELECT target_id AS id,
         json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.sku') AS sku,
         json_extract_string(body, '$.category') AS category, json_extract_string(body, '$.unit') AS unit,
         json_extract_string(body, '$.brand') AS brand,
         CAST(round(coalesce(CASE WHEN json_type(body, '$.costPerUnit') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.costPerUnit') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) AS cost_per_unit,
         CAST(round(coalesce(CASE WHEN json_type(body, '$.stockOnHand') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.stockOnHand') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) AS stock_on_hand,
         CAST(round(coalesce(CASE WHEN json_type(body, '$.reorderLevel') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.reorderLevel') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) AS reorder_level,
         CAST(round(coalesce(CASE WHEN json_type(body, '$.reorderQty') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.reorderQty') AS DECIMAL(30,10)) END, 0), 4) AS DECIMAL(12,4)) AS reorder_qty,
         json_extract_string(body, '$.note') AS note
  FROM created
), p AS (
  SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests
  WHERE kind = 'patch_supply' AND target_id IN (SELECT id FROM base)
), last AS (
  SELECT target_id, count(*) AS patch_count,
         arg_max(json_extract_string(body, '$.name'), {'t': requested_at, 'r': request_id}) FILTER (WHERE coalesce(json_type(body, '$.name'), 'NULL') <> 'NULL') AS name,
         arg_max(json_extract_string(body, '$.sku'), {'t': requested_at, 'r': request_id}) FILTER (WHERE coalesce(json_type(body, '$.sku'), 'NULL') <> 'NULL') AS sku,
         arg_max(json_extract_string(body, '$.category'), {'t': requested_at, 'r': request_id}) FILTER (WHERE coalesce(json_type(body, '$.category'), 'NULL') <> 'NULL') AS category,
         arg_max(json_extract_string(body, '$.unit'), {'t': requested_at, 'r': request_id}) FILTER (WHERE coalesce(json_type(body, '$.unit'), 'NULL') <> 'NULL') AS unit,
         arg_max(json_extract_string(body, '$.brand'), {'t': requested_at, 'r': request_id}) FILTER (WHERE coalesce(json_type(body, '$.brand'), 'NULL') <> 'NULL') AS brand,
         arg_max(CAST(round(CAST(json_extract_string(body, '$.costPerUnit') AS DECIMAL(30,10)), 4) AS DECIMAL(12,4)), {'t': requested_at, 'r': request_id}) FILTER (WHERE json_type(body, '$.costPerUnit') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS cost_per_unit,
         arg_max(CAST(round(CAST(json_extract_string(body, '$.stockOnHand') AS DECIMAL(30,10)), 4) AS DECIMAL(12,4)), {'t': requested_at, 'r': request_id}) FILTER (WHERE json_type(body, '$.stockOnHand') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS stock_on_hand,
         arg_max(CAST(round(CAST(json_extract_string(body, '$.reorderLevel') AS DECIMAL(30,10)), 4) AS DECIMAL(12,4)), {'t': requested_at, 'r': request_id}) FILTER (WHERE json_type(body, '$.reorderLevel') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS reorder_level,
         arg_max(CAST(round(CAST(json_extract_string(body, '$.reorderQty') AS DECIMAL(30,10)), 4) AS DECIMAL(12,4)), {'t': requested_at, 'r': request_id}) FILTER (WHERE json_type(body, '$.reorderQty') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS reorder_qty,
         arg_max(json_extract_string(body, '$.note'), {'t': requested_at, 'r': request_id}) FILTER (WHERE coalesce(json_type(body, '$.note'), 'NULL') <> 'NULL') AS note,
         arg_max(CAST(json_extract_string(body, '$.isActive') AS BOOLEAN), {'t': requested_at, 'r': request_id}) FILTER (WHERE json_type(body, '$.isActive') = 'BOOLEAN') AS is_active
  FROM p GROUP BY 1
)
SELECT b.id AS supply_id, coalesce(l.name, b.name) AS name, coalesce(l.sku, b.sku) AS sku,
       coalesce(l.category, b.category) AS category, coalesce(l.unit, b.unit) AS unit,
       coalesce(l.brand, b.brand) AS brand, coalesce(l.cost_per_unit, b.cost_per_unit) AS cost_per_unit,
       coalesce(l.stock_on_hand, b.stock_on_hand) AS stock_on_hand,
       coalesce(l.reorder_level, b.reorder_level) AS reorder_level,
       coalesce(l.reorder_qty, b.reorder_qty) AS reorder_qty, coalesce(l.note, b.note) AS note,
       coalesce(l.is_active, true) AS is_active, coalesce(l.patch_count, 0) AS patch_count
FROM base b LEFT JOIN last l ON l.target_id = b.id
