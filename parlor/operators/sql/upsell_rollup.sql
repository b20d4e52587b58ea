-- Upsold active lines of active visits in 2024.
SELECT count(*) AS upsell_count,
       CAST(coalesce(sum(l.price_snapshot), 0) AS DECIMAL(18,2)) AS upsell_revenue
FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')
  AND coalesce(l.status, '') <> 'CANCELED' AND l.is_upsell
