-- Commissions (exported and newly accrued) of the visits that commission requests name.
WITH named AS (
  SELECT DISTINCT json_extract_string(body, '$.appointmentId') AS aid FROM api_requests
  WHERE kind = 'generate_commissions'
), rows AS (
  SELECT appointment_id, id AS commission_id, appointment_service_id, staff_id, staff_name_snapshot,
         service_name_snapshot, line_price, commission_rate, commission_amount, created_at
  FROM service_commissions
  UNION ALL
  SELECT appointment_id, CAST(NULL AS VARCHAR), appointment_service_id, staff_id, staff_name_snapshot,
         service_name_snapshot, line_price, commission_rate, commission_amount, created_at
  FROM ({accrued})
)
SELECT * FROM rows WHERE appointment_id IN (SELECT aid FROM named)
ORDER BY appointment_id, created_at, appointment_service_id
