-- The 10 technicians with the highest active-line revenue on 2024-12-14.
WITH g AS (
  SELECT l.assigned_staff_id AS staff_id,
         coalesce(l.assigned_staff_name, concat_ws(' ', s.first_name, s.last_name), '') AS staff_name,
         count(*) AS service_count,
         CAST(sum(l.price_snapshot) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(l.duration_min_snapshot) AS BIGINT) AS booked_minutes
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  LEFT JOIN staff s ON s.id = l.assigned_staff_id
  WHERE a.appointment_date = DATE '2024-12-14' AND coalesce(l.status, '') <> 'CANCELED'
    AND l.assigned_staff_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, service_count DESC, staff_id, staff_name) AS INTEGER) AS rank,
       staff_id, staff_name, service_count, revenue, booked_minutes
FROM g ORDER BY rank LIMIT 10
