-- Exported periods plus accepted create_payroll_period requests, newest start first.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests
           WHERE kind = 'create_payroll_period'),
v AS (SELECT *, TRY_CAST(json_extract_string(body, '$.startDate') AS DATE) AS s,
             TRY_CAST(json_extract_string(body, '$.endDate') AS DATE) AS e FROM r)
SELECT * FROM (
  SELECT id AS period_id, start_date, end_date, status, note, created_at FROM payroll_periods
  UNION ALL
  SELECT target_id, s, e, 'OPEN', json_extract_string(body, '$.note'), requested_at FROM v
  WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
)
ORDER BY start_date DESC, created_at DESC, period_id
