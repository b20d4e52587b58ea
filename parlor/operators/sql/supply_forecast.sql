-- Every active supply with its 2024 use, cost, low-stock flag and days of stock left (366 days).
WITH s AS (SELECT * FROM ({current_supplies}) WHERE is_active),
u AS ({supply_usage}),
j AS (
  SELECT s.*, CAST(coalesce(u.used_qty, 0) AS DECIMAL(24,8)) AS used,
         CAST(s.stock_on_hand * 10000 AS HUGEINT) AS n, CAST(coalesce(u.used_qty, 0) * 100000000 AS HUGEINT) AS q
  FROM s LEFT JOIN u ON u.supply_id = s.supply_id
)
SELECT supply_id, name, unit, stock_on_hand, reorder_level, cost_per_unit, used AS used_qty,
       CAST(round(used * cost_per_unit, 2) AS DECIMAL(18,2)) AS usage_cost,
       stock_on_hand <= reorder_level AS is_low_stock,
       CASE WHEN q > 0 THEN CAST(CAST((2 * n * 366 * 100000 + q) // (2 * q) AS DECIMAL(38,0)) / 10 AS DECIMAL(14,1)) END AS days_left
FROM j
ORDER BY is_low_stock DESC, usage_cost DESC, name, supply_id
