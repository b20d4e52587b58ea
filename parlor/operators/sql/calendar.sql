-- Visits dated 2025-01-20..2025-01-31 with participants and their lines, one row each.
SELECT a.id AS appointment_id, a.appointment_date, a.start_at, a.end_at, a.status, a.note,
       a.reception_note, a.technician_note, a.customer_booked, a.has_private_booking,
       a.service_total, a.grand_total, p.id AS participant_id, p.customer_id,
       p.customer_name_snapshot AS customer_name, p.customer_phone_snapshot AS customer_phone,
       p.is_vip_snapshot AS is_vip, l.id AS service_line_id, l.service_id,
       l.service_name_snapshot AS service_name, l.duration_min_snapshot AS duration_min,
       l.price_snapshot AS price, l.assigned_staff_id, l.assigned_staff_name, l.is_private_booking,
       l.private_booking_staff_id, l.sequence_no, l.parallel_group, l.status AS service_status
FROM appointments a
LEFT JOIN appointment_participants p ON p.appointment_id = a.id
LEFT JOIN appointment_services l ON l.appointment_participant_id = p.id
WHERE a.appointment_date BETWEEN DATE '2025-01-20' AND DATE '2025-01-31'
ORDER BY a.appointment_date, a.start_at, p.position_no NULLS LAST, l.sequence_no NULLS LAST,
         l.parallel_group NULLS LAST
