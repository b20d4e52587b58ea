-- active lines of active visits in 2024 per category snapshot.
SELECT coalesce(l.category_snapshot, 'Uncategorized') AS category,
       count(*) AS service_count,
       CAST(sum(l.price_snapshot) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(l.supply_charge_snapshot) AS DECIMAL(18,2)) AS supply_cost,
       CAST(sum(l.price_snapshot) - sum(l.supply_charge_snapshot) AS DECIMAL(18,2)) AS profit
FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')
  AND coalesce(l.status, '') <> 'CANCELED'
GROUP BY 1
ORDER BY revenue DESC, category
