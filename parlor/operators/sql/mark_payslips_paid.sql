-- Payslips marked paid by single requests, with their final payment fields.
{payroll}
SELECT period_id, staff_id, status, payment_method, payment_note, payment_date FROM final WHERE marked
