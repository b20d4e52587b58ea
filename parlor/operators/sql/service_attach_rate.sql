-- active lines per participant of active visits in 2024; participants without lines count.
WITH p AS (
  SELECT p.id FROM appointment_participants p JOIN appointments a ON a.id = p.appointment_id
  WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')
), c AS (
  SELECT (SELECT count(*) FROM p) AS participants,
         (SELECT count(*) FROM appointment_services l
          WHERE coalesce(l.status, '') <> 'CANCELED'
            AND l.appointment_participant_id IN (SELECT id FROM p)) AS lines
)
SELECT CAST(CASE WHEN participants = 0 THEN 0
                 ELSE ((200 * lines + participants) // (2 * participants)) / 100.0 END AS DECIMAL(10,2)) AS attach_rate
FROM c
