-- Lines marked completed by requests: the last request stamps completed_at.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id FROM api_requests
           WHERE kind = 'complete_service_line')
SELECT l.id AS line_id, l.appointment_id, 'COMPLETED' AS status,
       arg_max(r.requested_at, (r.requested_at, r.request_id)) AS completed_at, count(*) AS requests
FROM r JOIN appointment_services l ON l.id = r.target_id
GROUP BY 1, 2
