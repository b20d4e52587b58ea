-- Active customers, newest first, with a trimmed display name.
SELECT id AS customer_id,
       trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS full_name,
       phone, phone_digits, email, visit_count, total_spent, created_at
FROM customers WHERE is_active
ORDER BY created_at DESC, customer_id
