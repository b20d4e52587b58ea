-- One payslip line per commission claimed by an accepted payroll run.
{payroll}
SELECT c.pid AS period_id, c.staff_id, x.appointment_id, c.appointment_service_id,
       x.service_name_snapshot AS service_name, c.line_price AS service_price, c.commission_amount AS commission
FROM claims c JOIN (
  SELECT appointment_service_id, appointment_id, service_name_snapshot FROM service_commissions
  WHERE payroll_period_id IS NULL
  UNION ALL
  SELECT appointment_service_id, appointment_id, service_name_snapshot FROM ({accrued})
) x ON x.appointment_service_id = c.appointment_service_id
