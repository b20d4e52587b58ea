-- Periods marked paid: payslips the period payment made paid, and all payslips.
{payroll}
SELECT pm.pid AS period_id, 'PAID' AS status,
       count(f.staff_id) FILTER (WHERE f.paid_by_period) AS payslips_marked, count(f.staff_id) AS payslips_total
FROM pm LEFT JOIN final f ON f.period_id = pm.pid
GROUP BY pm.pid
