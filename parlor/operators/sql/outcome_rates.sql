-- Completed, canceled and no-show counts and rates of visits in 2024; revenue lost to no-shows.
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE status = 'COMPLETED') AS completed_count,
         count(*) FILTER (WHERE status = 'CANCELED') AS canceled_count,
         count(*) FILTER (WHERE status = 'NO_SHOW') AS no_show_count,
         coalesce(sum(service_total - coalesce(discount, 0)) FILTER (WHERE status = 'NO_SHOW'), 0) AS lost
  FROM appointments
  WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT completed_count, canceled_count, no_show_count,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((20000 * completed_count + n) // (2 * n)) / 100.0 END AS DECIMAL(7,2)) AS completion_rate,
       CAST(CASE WHEN n = 0 THEN 0 ELSE ((20000 * canceled_count + n) // (2 * n)) / 100.0 END AS DECIMAL(7,2)) AS cancellation_rate,
       CAST(lost AS DECIMAL(18,2)) AS lost_revenue
FROM c
