-- Staffed active lines of active visits in 2024 per technician id and display name.
WITH l AS (
  SELECT l.*, coalesce(l.assigned_staff_name, concat_ws(' ', s.first_name, s.last_name), '') AS staff_name,
         c.line_commission
  FROM appointment_services l
  JOIN appointments a ON a.id = l.appointment_id
  LEFT JOIN staff s ON s.id = l.assigned_staff_id
  LEFT JOIN (SELECT appointment_service_id, sum(commission_amount) AS line_commission
             FROM service_commissions GROUP BY 1) c ON c.appointment_service_id = l.id
  WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')
    AND coalesce(l.status, '') <> 'CANCELED'
    AND l.assigned_staff_id IS NOT NULL
), g AS (
  SELECT assigned_staff_id AS staff_id, staff_name, count(*) AS n,
         sum(price_snapshot) AS revenue,
         CAST(sum(CAST(round(price_snapshot * 100) AS BIGINT)) AS BIGINT) AS cents,
         CAST(coalesce(sum(duration_min_snapshot), 0) AS BIGINT) AS minutes,
         coalesce(sum(price_snapshot) FILTER (WHERE is_private_booking), 0) AS private_revenue,
         coalesce(sum(line_commission), 0) AS commission
  FROM l GROUP BY 1, 2
)
SELECT staff_id, staff_name, n AS service_count,
       CAST(revenue AS DECIMAL(18,2)) AS revenue,
       minutes AS booked_minutes,
       CAST(CASE WHEN minutes = 0 THEN 0
                 ELSE sign(cents) * ((2 * abs(cents) * 60 + minutes) // (2 * minutes)) / 100.0 END AS DECIMAL(18,2)) AS revenue_per_hour,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 AS DECIMAL(18,2)) AS average_ticket,
       CAST(private_revenue AS DECIMAL(18,2)) AS private_revenue,
       CAST(commission AS DECIMAL(18,2)) AS commission
FROM g
ORDER BY revenue DESC, service_count DESC, staff_id, staff_name
