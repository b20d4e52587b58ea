-- Per visit date in 2024: active-visit revenue and visit count.
SELECT appointment_date AS date,
       CAST(sum(grand_total) AS DECIMAL(18,2)) AS revenue,
       count(*) AS appointment_count
FROM appointments
WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW')
GROUP BY appointment_date
ORDER BY date
