-- Planned minutes of active lines of visits in 2024 against actual minutes of timed active visits.
WITH v AS (
  SELECT * FROM appointments WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), planned AS (
  SELECT CAST(coalesce(sum(l.duration_min_snapshot), 0) AS BIGINT) AS planned_minutes
  FROM appointment_services l JOIN v ON v.id = l.appointment_id
  WHERE coalesce(l.status, '') <> 'CANCELED'
), actual AS (
  SELECT coalesce(sum(epoch_us(actual_end_at) - epoch_us(actual_start_at)), 0) AS us
  FROM v
  WHERE coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW')
    AND actual_start_at IS NOT NULL AND actual_end_at IS NOT NULL
)
SELECT planned_minutes,
       CAST(sign(us) * ((2 * abs(us) + 60000000) // 120000000) AS BIGINT) AS actual_minutes
FROM planned, actual
