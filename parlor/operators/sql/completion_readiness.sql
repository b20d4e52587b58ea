-- Per visit: lines, unfinished lines (null status not counted) and readiness.
WITH c AS (
  SELECT appointment_id, count(*) AS n,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'CANCELED')) AS open
  FROM appointment_services GROUP BY appointment_id
)
SELECT a.id AS appointment_id, coalesce(c.n, 0) AS total_lines, coalesce(c.open, 0) AS incomplete_lines,
       coalesce(c.n, 0) > 0 AND coalesce(c.open, 0) = 0 AS ready
FROM appointments a LEFT JOIN c ON c.appointment_id = a.id
