-- The 10 services with the highest active-line revenue on 2024-12-14.
WITH g AS (
  SELECT l.service_id, l.service_name_snapshot AS service_name,
         coalesce(l.category_snapshot, 'Uncategorized') AS category,
         count(*) AS service_count, CAST(sum(l.price_snapshot) AS DECIMAL(18,2)) AS revenue
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  WHERE a.appointment_date = DATE '2024-12-14' AND coalesce(l.status, '') <> 'CANCELED'
  GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, service_count DESC, service_id NULLS LAST,
                                  service_name NULLS LAST, category NULLS LAST) AS INTEGER) AS rank,
       service_id, service_name, category, service_count, revenue
FROM g ORDER BY rank LIMIT 10
