-- Per period after all payroll requests: status, payslip count and totals.
{payroll}
SELECT pe.id AS period_id, pe.start_date, pe.end_date,
       CASE WHEN pm.pid IS NOT NULL THEN 'PAID' WHEN r.pid IS NOT NULL THEN 'LOCKED' ELSE pe.status END AS status,
       count(f.staff_id) AS staff_count, CAST(coalesce(sum(f.total_services), 0) AS BIGINT) AS total_services,
       CAST(coalesce(sum(f.total_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(sum(f.commission_amount), 0) AS DECIMAL(18,2)) AS total_commission,
       CAST(coalesce(sum(f.tip_amount), 0) AS DECIMAL(18,2)) AS total_tip,
       CAST(coalesce(sum(f.bonus), 0) AS DECIMAL(18,2)) AS total_bonus,
       CAST(coalesce(sum(f.deduction), 0) AS DECIMAL(18,2)) AS total_deduction,
       CAST(coalesce(sum(f.net_pay), 0) AS DECIMAL(18,2)) AS total_net_pay,
       count(f.staff_id) FILTER (WHERE f.status = 'PAID') AS paid_count,
       count(f.staff_id) FILTER (WHERE f.status <> 'PAID') AS unpaid_count
FROM periods pe LEFT JOIN pm ON pm.pid = pe.id LEFT JOIN runs r ON r.pid = pe.id
LEFT JOIN final f ON f.period_id = pe.id
GROUP BY pe.id, pe.start_date, pe.end_date, pe.status, pm.pid, r.pid
