-- active-visit revenue of 2024-12-14, of its Monday-based week and of its month.
SELECT CAST(coalesce(sum(grand_total) FILTER (WHERE appointment_date = DATE '2024-12-14'), 0) AS DECIMAL(18,2)) AS day_revenue,
       CAST(coalesce(sum(grand_total) FILTER (WHERE date_trunc('week', appointment_date) = date_trunc('week', DATE '2024-12-14')), 0) AS DECIMAL(18,2)) AS week_revenue,
       CAST(coalesce(sum(grand_total) FILTER (WHERE date_trunc('month', appointment_date) = date_trunc('month', DATE '2024-12-14')), 0) AS DECIMAL(18,2)) AS month_revenue
FROM appointments
WHERE coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW')
