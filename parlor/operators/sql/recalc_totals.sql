-- Visit totals from live lines (non-null status, not CANCELED) and whether stored values are stale.
WITH live AS (
  SELECT appointment_id, sum(price_snapshot) AS total, bool_or(coalesce(is_private_booking, false)) AS private
  FROM appointment_services WHERE status IS NOT NULL AND status <> 'CANCELED'
  GROUP BY appointment_id
), v AS (
  SELECT a.id, CAST(coalesce(l.total, 0) AS DECIMAL(12,2)) AS st,
         CAST(coalesce(l.total, 0) - coalesce(a.discount, 0) AS DECIMAL(12,2)) AS gt,
         coalesce(l.private, false) AS hp, a.service_total, a.grand_total, a.has_private_booking
  FROM appointments a LEFT JOIN live l ON l.appointment_id = a.id
)
SELECT id AS appointment_id, st AS service_total, gt AS grand_total, hp AS has_private_booking,
       (st <> coalesce(service_total, 0) OR gt <> coalesce(grand_total, 0)
        OR hp <> coalesce(has_private_booking, false)) AS changed
FROM v
