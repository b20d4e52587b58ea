-- The 10 services with the most CANCELED lines on visits of 2024.
WITH g AS (
  SELECT l.service_id, l.service_name_snapshot AS service_name, count(*) AS cancel_count,
         CAST(sum(l.price_snapshot) AS DECIMAL(18,2)) AS canceled_revenue
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND l.status = 'CANCELED'
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY cancel_count DESC, canceled_revenue DESC,
                                  service_id NULLS LAST, service_name NULLS LAST) AS INTEGER) AS rank,
       service_id, service_name, cancel_count, canceled_revenue
FROM g ORDER BY rank LIMIT 10
