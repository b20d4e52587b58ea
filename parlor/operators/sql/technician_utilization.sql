-- Share of an eight-hour shift per active OWNER, MANAGER or TECHNICIAN booked on 2024-12-14.
WITH b AS (
  SELECT coalesce(sum(l.duration_min_snapshot), 0) AS booked
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  WHERE a.appointment_date = DATE '2024-12-14' AND coalesce(l.status, '') <> 'CANCELED'
    AND l.assigned_staff_id IS NOT NULL
), s AS (
  SELECT greatest(count(*), 1) AS n FROM staff
  WHERE is_active AND role IN ('OWNER', 'MANAGER', 'TECHNICIAN')
)
SELECT CAST(((20000 * booked + 480 * n) // (2 * 480 * n)) / 100.0 AS DECIMAL(10,2)) AS utilization_pct
FROM b, s
