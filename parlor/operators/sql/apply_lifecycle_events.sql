-- Visit status and lifecycle times after accepted check-in, start and complete requests.
WITH r AS (SELECT DISTINCT request_id, requested_at, kind, target_id FROM api_requests
           WHERE kind IN ('check_in', 'start_service', 'complete_appointment')),
ready AS (
  SELECT appointment_id, count(*) > 0
         AND count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'CANCELED')) = 0 AS ready
  FROM appointment_services GROUP BY 1
), ok AS (
  SELECT r.* FROM r JOIN appointments a ON a.id = r.target_id
  LEFT JOIN ready ON ready.appointment_id = r.target_id
  WHERE r.kind <> 'complete_appointment' OR coalesce(ready.ready, false)
), e AS (
  SELECT target_id,
         arg_max(CASE kind WHEN 'check_in' THEN 'CHECKED_IN' WHEN 'start_service' THEN 'SERVING' ELSE 'COMPLETED' END,
                 {'t': requested_at, 'r': request_id}) AS status,
         max(requested_at) FILTER (WHERE kind = 'check_in') AS ci,
         min(requested_at) FILTER (WHERE kind = 'start_service') AS st,
         min(requested_at) FILTER (WHERE kind = 'complete_appointment') AS en,
         count(*) AS n
  FROM ok GROUP BY 1
)
SELECT e.target_id AS appointment_id, e.status, coalesce(e.ci, a.checked_in_at) AS checked_in_at,
       coalesce(a.actual_start_at, e.st) AS actual_start_at, coalesce(a.actual_end_at, e.en) AS actual_end_at,
       e.n AS events_applied
FROM e JOIN appointments a ON a.id = e.target_id
