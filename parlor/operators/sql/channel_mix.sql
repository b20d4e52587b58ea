-- Walk-in versus booked visits in 2024, and active-visit private-booking visits.
SELECT count(*) FILTER (WHERE source = 'WALK_IN') AS walk_in_count,
       count(*) FILTER (WHERE source IS DISTINCT FROM 'WALK_IN') AS booked_count,
       count(*) FILTER (WHERE coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW') AND has_private_booking) AS private_booking_count,
       CAST(coalesce(sum(grand_total) FILTER (WHERE coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW') AND has_private_booking), 0) AS DECIMAL(18,2)) AS private_booking_revenue
FROM appointments
WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
