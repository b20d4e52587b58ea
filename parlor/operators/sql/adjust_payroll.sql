-- Payslips with an accepted adjustment, with their final values.
{payroll}
SELECT period_id, staff_id, total_services, total_revenue, commission_amount, tip_amount, bonus, deduction,
       net_pay, status
FROM final WHERE adjusted
