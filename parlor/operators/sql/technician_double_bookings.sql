-- Visits that share time with another visit of the same technician, comparing every two visits of each technician.
WITH b AS (
  SELECT DISTINCT l.assigned_staff_id AS staff_id, a.id, a.start_at, a.end_at
  FROM appointments a JOIN appointment_services l ON l.appointment_id = a.id
  WHERE coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW') AND coalesce(l.status, '') <> 'CANCELED'
    AND l.assigned_staff_id IS NOT NULL AND a.start_at < a.end_at
)
SELECT x.staff_id, x.id AS appointment_id, x.start_at, x.end_at, count(*) AS overlapping_visits
FROM b x JOIN b y ON x.staff_id = y.staff_id AND x.id <> y.id AND x.start_at < y.end_at AND y.start_at < x.end_at
GROUP BY ALL
