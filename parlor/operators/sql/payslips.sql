-- Each payslip as one document with its period and its commission lines by service name.
{payroll}
, docs AS (
  SELECT c.pid, c.staff_id,
         list({'appointment_id': x.appointment_id, 'appointment_service_id': c.appointment_service_id,
               'service_name': x.service_name_snapshot, 'service_price': c.line_price, 'commission': c.commission_amount}
              ORDER BY x.service_name_snapshot, c.appointment_service_id) AS lines
  FROM claims c JOIN (
    SELECT appointment_service_id, appointment_id, service_name_snapshot FROM service_commissions
    WHERE payroll_period_id IS NULL
    UNION ALL
    SELECT appointment_service_id, appointment_id, service_name_snapshot FROM ({accrued})
  ) x ON x.appointment_service_id = c.appointment_service_id
  GROUP BY 1, 2
)
SELECT f.period_id, pe.start_date, pe.end_date,
       CASE WHEN pm.pid IS NOT NULL THEN 'PAID' WHEN r.pid IS NOT NULL THEN 'LOCKED' ELSE pe.status END AS period_status,
       concat_ws(' ', s.first_name, s.last_name) AS staff_name, f.staff_id, f.total_services, f.total_revenue,
       f.commission_amount, f.tip_amount, f.bonus, f.deduction, f.net_pay, f.status, docs.lines
FROM final f JOIN periods pe ON pe.id = f.period_id
LEFT JOIN pm ON pm.pid = f.period_id LEFT JOIN runs r ON r.pid = f.period_id
LEFT JOIN staff s ON s.id = f.staff_id
LEFT JOIN docs ON docs.pid = f.period_id AND docs.staff_id = f.staff_id
