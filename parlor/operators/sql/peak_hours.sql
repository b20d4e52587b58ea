-- active visits of 2024 per UTC hour of start_at.
SELECT CAST(extract(hour FROM (start_at AT TIME ZONE 'UTC')) AS INTEGER) AS hour,
       count(*) AS appointment_count,
       CAST(sum(grand_total) AS DECIMAL(18,2)) AS revenue
FROM appointments
WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW')
GROUP BY 1
ORDER BY hour
