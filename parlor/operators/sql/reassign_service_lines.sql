-- Lines reassigned by accepted requests; the last accepted reassignment of a line survives.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests
           WHERE kind = 'reassign_service_line'),
v AS (
  SELECT *, trim(json_extract_string(body, '$.assignedStaffId')) AS sid,
         trim(json_extract_string(body, '$.assignedStaffName')) AS sname,
         nullif(trim(json_extract_string(body, '$.overrideReason')), '') AS why,
         nullif(trim(json_extract_string(body, '$.overrideByStaffId')), '') AS who
  FROM r
), ok AS (
  SELECT * FROM v
  WHERE coalesce(sid, '') <> '' AND coalesce(sname, '') <> ''
    AND target_id IN (SELECT id FROM appointment_services) AND sid IN (SELECT id FROM staff)
), last AS (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY requested_at DESC, request_id DESC) AS k,
         count(*) OVER (PARTITION BY target_id) AS reassignments
  FROM ok
)
SELECT target_id AS line_id, sid AS assigned_staff_id, sname AS assigned_staff_name,
       why AS override_reason, who AS override_by_staff_id, requested_at AS overridden_at, reassignments
FROM last WHERE k = 1
