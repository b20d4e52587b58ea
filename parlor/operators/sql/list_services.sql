-- The whole catalog by name.
SELECT id AS service_id, name, category, duration_min, price, supply_charge, description, is_active
FROM services ORDER BY name, service_id
