-- Every payslip with the technician's current name, highest net pay first.
{payroll}
SELECT f.period_id, f.staff_id, f.total_services, f.total_revenue, f.commission_amount, f.tip_amount, f.bonus,
       f.deduction, f.net_pay, f.status, concat_ws(' ', s.first_name, s.last_name) AS staff_name,
       f.payment_method, f.payment_date
FROM final f LEFT JOIN staff s ON s.id = f.staff_id
ORDER BY f.net_pay DESC, f.commission_amount DESC, f.period_id, f.staff_id
