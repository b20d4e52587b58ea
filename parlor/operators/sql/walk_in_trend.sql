-- Per visit date in 2024: walk-in and booked counts over every status.
SELECT appointment_date AS date,
       count(*) FILTER (WHERE source = 'WALK_IN') AS walk_in,
       count(*) FILTER (WHERE source IS DISTINCT FROM 'WALK_IN') AS booked
FROM appointments
WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1 ORDER BY date
