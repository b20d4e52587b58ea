-- Of the 15 highest-revenue services of 2024, the 10 with the highest profit.
WITH g AS (
  SELECT l.service_id, l.service_name_snapshot AS service_name,
         coalesce(l.category_snapshot, 'Uncategorized') AS category,
         count(*) AS service_count,
         CAST(sum(l.price_snapshot) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(l.supply_charge_snapshot) AS DECIMAL(18,2)) AS supply_cost
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  WHERE a.appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    AND coalesce(a.status, '') NOT IN ('CANCELED', 'NO_SHOW')
    AND coalesce(l.status, '') <> 'CANCELED'
  GROUP BY 1, 2, 3
), top AS (
  SELECT *, CAST(revenue - supply_cost AS DECIMAL(18,2)) AS profit,
         row_number() OVER (ORDER BY revenue DESC, service_count DESC, service_id NULLS LAST,
                            service_name NULLS LAST, category NULLS LAST) AS revenue_rank
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY profit DESC, revenue_rank) AS INTEGER) AS rank,
       service_id, service_name, category, service_count, revenue, supply_cost, profit
FROM top WHERE revenue_rank <= 15
ORDER BY rank
LIMIT 10
