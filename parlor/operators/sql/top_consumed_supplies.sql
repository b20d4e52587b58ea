-- The ten active supplies with the highest usage cost in 2024.
WITH s AS (SELECT * FROM ({current_supplies}) WHERE is_active),
u AS ({supply_usage}),
j AS (SELECT s.supply_id, s.name, s.unit, u.used_qty,
             CAST(round(u.used_qty * s.cost_per_unit, 2) AS DECIMAL(18,2)) AS usage_cost
      FROM s JOIN u ON u.supply_id = s.supply_id)
SELECT CAST(row_number() OVER (ORDER BY usage_cost DESC, used_qty DESC, supply_id) AS INTEGER) AS rank,
       supply_id, name, unit, used_qty, usage_cost
FROM j ORDER BY rank LIMIT 10
