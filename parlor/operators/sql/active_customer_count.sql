-- Customers whose is_active is true.
SELECT count(*) FILTER (WHERE is_active) AS total_customers FROM customers
