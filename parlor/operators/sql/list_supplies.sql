-- Active supplies by name.
SELECT supply_id, name, sku, category, unit, brand, cost_per_unit, stock_on_hand, reorder_level, reorder_qty, note
FROM ({current_supplies}) WHERE is_active
ORDER BY name, supply_id
