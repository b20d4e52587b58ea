-- Upsold active lines of visits dated 2024-12-14, any visit status.
SELECT count(*) AS upsell_count, CAST(coalesce(sum(l.price_snapshot), 0) AS DECIMAL(18,2)) AS upsell_revenue
FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
WHERE a.appointment_date = DATE '2024-12-14' AND coalesce(l.status, '') <> 'CANCELED' AND l.is_upsell
