-- Rows per table and month after one load of the log's bookings and visit events into the exported tables.
WITH booked AS (
  SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests
  WHERE kind = 'create_booking' AND target_id IS NOT NULL AND target_id NOT IN (SELECT id FROM appointments)
    AND request_id NOT IN (SELECT request_id FROM ({validate_bookings}))
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY requested_at, request_id) = 1
), visits AS (
  SELECT id, date_trunc('month', appointment_date) AS month FROM appointments
), held AS (
  SELECT 'appointments' AS table_name, month, 1 AS n, 0 AS added,
         CASE WHEN id IN (SELECT appointment_id FROM ({apply_lifecycle_events})) THEN 1 ELSE 0 END AS updated
  FROM visits
  UNION ALL
  SELECT 'appointment_participants', month, 1, 0, 0
  FROM appointment_participants p LEFT JOIN visits v ON v.id = p.appointment_id
  UNION ALL
  SELECT 'appointment_services', month, 1, 0, 0
  FROM appointment_services s LEFT JOIN visits v ON v.id = s.appointment_id
), fresh AS (
  SELECT date_trunc('month', TRY_CAST(json_extract_string(body, '$.appointmentDate') AS DATE)) AS month,
         json_array_length(body, '$.participants') AS people,
         len(json_extract(body, '$.participants[*].services[*]')) AS lines
  FROM booked
), together AS (
  SELECT * FROM held
  UNION ALL SELECT 'appointments', month, 1, 1, 0 FROM fresh
  UNION ALL SELECT 'appointment_participants', month, people, people, 0 FROM fresh
  UNION ALL SELECT 'appointment_services', month, lines, lines, 0 FROM fresh
)
SELECT table_name, CAST(month AS DATE) AS month, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(added) AS BIGINT) AS added, CAST(sum(updated) AS BIGINT) AS updated,
       sum(added) + sum(updated) > 0 AS rewritten
FROM together GROUP BY 1, 2
