-- Periods locked by accepted runs, with the payslips made and the commissions claimed.
{payroll}
SELECT r.pid AS period_id, 'LOCKED' AS status, count(DISTINCT c.staff_id) AS staff_count,
       count(c.appointment_service_id) AS claimed_commissions
FROM runs r LEFT JOIN claims c ON c.pid = r.pid
GROUP BY r.pid
