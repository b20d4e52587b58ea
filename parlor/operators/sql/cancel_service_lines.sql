-- Visits with lines canceled by requests: distinct canceled lines and totals from the remaining live lines.
WITH r AS (SELECT DISTINCT request_id, target_id FROM api_requests WHERE kind = 'cancel_service_line'),
canceled AS (SELECT DISTINCT l.id, l.appointment_id FROM r JOIN appointment_services l ON l.id = r.target_id),
after AS (
  SELECT l.appointment_id, l.price_snapshot, l.is_private_booking,
         CASE WHEN l.id IN (SELECT id FROM canceled) THEN 'CANCELED' ELSE l.status END AS status
  FROM appointment_services l WHERE l.appointment_id IN (SELECT appointment_id FROM canceled)
), live AS (
  SELECT appointment_id, sum(price_snapshot) AS total, bool_or(coalesce(is_private_booking, false)) AS private
  FROM after WHERE status IS NOT NULL AND status <> 'CANCELED' GROUP BY 1
), per AS (SELECT appointment_id, count(*) AS canceled_lines FROM canceled GROUP BY 1)
SELECT per.appointment_id, per.canceled_lines,
       CAST(coalesce(live.total, 0) AS DECIMAL(12,2)) AS service_total,
       CAST(coalesce(live.total, 0) - coalesce(a.discount, 0) AS DECIMAL(12,2)) AS grand_total,
       coalesce(live.private, false) AS has_private_booking
FROM per JOIN appointments a ON a.id = per.appointment_id
LEFT JOIN live ON live.appointment_id = per.appointment_id
