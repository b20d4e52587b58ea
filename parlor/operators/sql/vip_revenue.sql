-- Revenue of active visits in 2024 having a VIP participant, each visit once.
SELECT CAST(coalesce(sum(grand_total), 0) AS DECIMAL(18,2)) AS vip_revenue
FROM appointments a
WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW')
  AND EXISTS (SELECT 1 FROM appointment_participants p
              WHERE p.appointment_id = a.id AND p.is_vip_snapshot)
