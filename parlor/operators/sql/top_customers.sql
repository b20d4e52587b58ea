-- The 10 customers or guest names credited the most active-visit visit revenue in 2024.
WITH g AS (
  SELECT coalesce(p.customer_id, 'GUEST') AS customer_id, p.customer_name_snapshot AS customer_name,
         count(DISTINCT p.appointment_id) AS visits,
         CAST(sum(a.grand_total) AS DECIMAL(18,2)) AS revenue
  FROM appointment_participants p JOIN appointments a ON a.id = p.appointment_id
  WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, visits DESC, customer_id NULLS LAST,
                                  customer_name NULLS LAST) AS INTEGER) AS rank,
       customer_id, customer_name, visits, revenue
FROM g ORDER BY rank LIMIT 10
