-- Visits of 2024-12-14 per stored status.
SELECT coalesce(status, 'UNKNOWN') AS status, count(*) AS count
FROM appointments WHERE appointment_date = DATE '2024-12-14'
GROUP BY 1 ORDER BY count DESC, status
