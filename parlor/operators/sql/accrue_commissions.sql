-- Commissions of completed, staffed lines of paid visits named by the first accepted request.
WITH r AS (SELECT DISTINCT request_id, requested_at, json_extract_string(body, '$.appointmentId') AS aid
           FROM api_requests WHERE kind = 'generate_commissions'),
ok AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.aid ORDER BY r.requested_at, r.request_id) AS n
  FROM r JOIN appointments a ON a.id = r.aid WHERE a.payment_status = 'PAID'
)
SELECT l.id AS appointment_service_id, l.appointment_id, l.appointment_participant_id,
       l.assigned_staff_id AS staff_id, l.assigned_staff_name AS staff_name_snapshot, l.service_id,
       l.service_name_snapshot, l.price_snapshot AS line_price,
       CAST(coalesce(s.commission_rate, 0) AS DECIMAL(6,2)) AS commission_rate,
       CAST(round(l.price_snapshot * coalesce(s.commission_rate, 0) * 0.01, 2) AS DECIMAL(12,2)) AS commission_amount,
       ok.requested_at AS created_at, ok.request_id
FROM ok
JOIN appointment_services l ON l.appointment_id = ok.aid
JOIN staff s ON s.id = l.assigned_staff_id
WHERE ok.n = 1 AND l.status = 'COMPLETED'
  AND NOT EXISTS (SELECT 1 FROM service_commissions c WHERE c.appointment_service_id = l.id)
