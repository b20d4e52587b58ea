-- Commissions of visits dated in 2024 per staff id and name snapshot.
SELECT c.staff_id, c.staff_name_snapshot AS staff_name, count(*) AS service_count,
       CAST(sum(c.line_price) AS DECIMAL(18,2)) AS gross_sales,
       CAST(sum(c.commission_amount) AS DECIMAL(18,2)) AS total_commission
FROM service_commissions c
WHERE c.appointment_id IN (SELECT id FROM appointments
                           WHERE appointment_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
GROUP BY 1, 2
ORDER BY total_commission DESC, staff_id, staff_name
