-- add_service_line requests against participants of open visits, with catalog snapshots and defaults.
WITH r AS (SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'add_service_line'),
v AS (
  SELECT r.*, p.id AS pid, p.appointment_id, a.status AS visit_status, s.id AS svc, s.duration_min, s.price,
         json_extract_string(r.body, '$.serviceId') AS service_id,
         json_extract_string(r.body, '$.assignedStaffId') AS staff
  FROM r LEFT JOIN appointment_participants p ON p.id = r.target_id
  LEFT JOIN appointments a ON a.id = p.appointment_id
  LEFT JOIN services s ON s.id = json_extract_string(r.body, '$.serviceId')
), w AS (
  SELECT *, CASE WHEN trim(coalesce(service_id, '')) = '' THEN 'MISSING_SERVICE_ID'
                 WHEN pid IS NULL THEN 'PARTICIPANT_NOT_FOUND'
                 WHEN coalesce(visit_status, '') NOT IN ('SCHEDULED', 'CHECKED_IN', 'SERVING') THEN 'APPOINTMENT_NOT_OPEN'
                 WHEN svc IS NULL THEN 'UNKNOWN_SERVICE'
                 WHEN staff IS NOT NULL AND staff NOT IN (SELECT id FROM staff) THEN 'UNKNOWN_STAFF' END AS reason
  FROM v
)
SELECT request_id, reason IS NULL AS accepted, reason, target_id AS participant_id, appointment_id, service_id,
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(round(CAST(json_extract_string(body, '$.price') AS DECIMAL(30,10)), 2) AS DECIMAL(12,2)) ELSE price END END AS price_snapshot,
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(body, '$.durationMin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(trunc(CAST(json_extract_string(body, '$.durationMin') AS DECIMAL(30,10))) AS INTEGER) ELSE duration_min END END AS duration_min_snapshot,
       CASE WHEN reason IS NULL THEN CASE WHEN json_exists(body, '$.status') THEN json_extract_string(body, '$.status') ELSE 'SCHEDULED' END END AS status
FROM w
