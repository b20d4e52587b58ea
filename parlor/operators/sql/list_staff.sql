-- All staff by first then last name.
SELECT id AS staff_id, first_name, last_name, email, phone, role, color, commission_rate, is_active
FROM staff ORDER BY first_name, last_name, staff_id
