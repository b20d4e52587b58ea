-- Payslips of accepted payroll runs: the first run of a period not closed when it arrives
-- claims unclaimed commissions created in the period; overlapping periods go to the earlier run.
-- The accrued placeholder below stands for the statement of commissions accrued from the request log.
WITH created AS (
  SELECT DISTINCT target_id AS id, TRY_CAST(json_extract_string(body, '$.startDate') AS DATE) AS start_date,
         TRY_CAST(json_extract_string(body, '$.endDate') AS DATE) AS end_date, 'OPEN' AS status
  FROM api_requests WHERE kind = 'create_payroll_period'
), periods AS (
  SELECT id, start_date, end_date, status FROM payroll_periods
  UNION ALL
  SELECT * FROM created WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), p AS (
  SELECT DISTINCT request_id, requested_at, kind, json_extract_string(body, '$.payrollPeriodId') AS pid
  FROM api_requests WHERE kind IN ('generate_payroll', 'mark_period_paid')
), first_mark AS (
  SELECT pid, min({'t': requested_at, 'r': request_id}) AS o FROM p
  WHERE kind = 'mark_period_paid' AND pid IN (SELECT id FROM periods) GROUP BY pid
), gens AS (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY requested_at, request_id) AS n
  FROM p WHERE kind = 'generate_payroll' AND pid IN (SELECT id FROM periods)
), runs AS (
  SELECT g.pid, g.requested_at, g.request_id, pe.start_date, pe.end_date
  FROM gens g JOIN periods pe ON pe.id = g.pid LEFT JOIN first_mark f ON f.pid = g.pid
  WHERE g.n = 1 AND pe.status NOT IN ('LOCKED', 'PAID')
    AND (f.o IS NULL OR f.o > {'t': g.requested_at, 'r': g.request_id})
), comm AS (
  SELECT appointment_service_id, staff_id, line_price, commission_amount, created_at
  FROM service_commissions WHERE payroll_period_id IS NULL
  UNION ALL
  SELECT appointment_service_id, staff_id, line_price, commission_amount, created_at FROM ({accrued})
), claims AS (
  SELECT c.*, r.pid,
         row_number() OVER (PARTITION BY c.appointment_service_id ORDER BY r.requested_at, r.request_id) AS k
  FROM comm c JOIN runs r
    ON CAST(c.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN r.start_date AND r.end_date
)
SELECT pid AS period_id, staff_id, count(*) AS total_services,
       CAST(sum(line_price) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(commission_amount) AS DECIMAL(18,2)) AS commission_amount,
       CAST(0 AS DECIMAL(18,2)) AS tip_amount, CAST(0 AS DECIMAL(18,2)) AS bonus,
       CAST(0 AS DECIMAL(18,2)) AS deduction,
       CAST(sum(commission_amount) AS DECIMAL(18,2)) AS net_pay, 'PENDING' AS status
FROM claims WHERE k = 1
GROUP BY 1, 2
