-- Visit metrics of 2024-12-14 over visits that are not NO_SHOW.
SELECT count(*) AS total_appointments,
       coalesce(avg(CAST(grand_total AS DOUBLE)) FILTER (WHERE grand_total <> 0), 0) AS average_ticket,
       count(*) FILTER (WHERE source = 'WALK_IN') AS walk_in_count,
       count(*) FILTER (WHERE source IS DISTINCT FROM 'WALK_IN') AS booked_count,
       count(*) FILTER (WHERE has_private_booking) AS private_booking_count,
       count(*) FILTER (WHERE payment_status = 'UNPAID') AS unpaid_count,
       count(*) FILTER (WHERE payment_status = 'PARTIAL') AS partial_count,
       count(*) FILTER (WHERE status = 'CANCELED'
                        AND CAST(updated_at AT TIME ZONE 'UTC' AS DATE) = appointment_date) AS same_day_cancellation_count
FROM appointments
WHERE appointment_date = DATE '2024-12-14' AND coalesce(status, '') <> 'NO_SHOW'
