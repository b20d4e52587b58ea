-- New customers created in 2024; served customers of active visits in 2024 and those seen before it.
WITH per_customer AS (
  SELECT p.customer_id,
         min(a.appointment_date) AS first_visit,
         bool_or(a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
                 AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')) AS served
  FROM appointment_participants p JOIN appointments a ON a.id = p.appointment_id
  WHERE p.customer_id IS NOT NULL
  GROUP BY p.customer_id
), s AS (
  SELECT count(*) AS served_customers,
         count(*) FILTER (WHERE first_visit < DATE '2024-01-01') AS returning_customers
  FROM per_customer WHERE served
)
SELECT (SELECT count(*) FROM customers
        WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
          AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS new_customers,
       served_customers, returning_customers,
       CAST(CASE WHEN served_customers = 0 THEN 0
                 ELSE ((20000 * returning_customers + served_customers) // (2 * served_customers)) / 100.0
            END AS DECIMAL(7,2)) AS retention_rate
FROM s
