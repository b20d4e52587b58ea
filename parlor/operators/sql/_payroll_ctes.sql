-- Payroll after all payroll requests, as shared common table expressions.
WITH created AS (
  SELECT DISTINCT target_id AS id, TRY_CAST(json_extract_string(body, '$.startDate') AS DATE) AS start_date,
         TRY_CAST(json_extract_string(body, '$.endDate') AS DATE) AS end_date, 'OPEN' AS status
  FROM api_requests WHERE kind = 'create_payroll_period'
), periods AS (
  SELECT id, start_date, end_date, status FROM payroll_periods
  UNION ALL
  SELECT * FROM created WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), p AS (
  SELECT DISTINCT request_id, requested_at, kind, body, json_extract_string(body, '$.payrollPeriodId') AS pid,
         json_extract_string(body, '$.staffId') AS sid, {'t': requested_at, 'r': request_id} AS o
  FROM api_requests WHERE kind IN ('generate_payroll', 'adjust_payslip', 'mark_payslip_paid', 'mark_period_paid')
), pm AS (
  SELECT pid, min(o) AS o, arg_min(requested_at, o) AS at FROM p
  WHERE kind = 'mark_period_paid' AND pid IN (SELECT id FROM periods) GROUP BY pid
), gens AS (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY requested_at, request_id) AS n
  FROM p WHERE kind = 'generate_payroll' AND pid IN (SELECT id FROM periods)
), runs AS (
  SELECT g.pid, g.o, g.requested_at, pe.start_date, pe.end_date
  FROM gens g JOIN periods pe ON pe.id = g.pid LEFT JOIN pm ON pm.pid = g.pid
  WHERE g.n = 1 AND pe.status NOT IN ('LOCKED', 'PAID') AND (pm.o IS NULL OR pm.o > g.o)
), comm AS (
  SELECT appointment_service_id, staff_id, line_price, commission_amount, created_at
  FROM service_commissions WHERE payroll_period_id IS NULL
  UNION ALL
  SELECT appointment_service_id, staff_id, line_price, commission_amount, created_at FROM ({accrued})
), claims AS (
  SELECT * FROM (
    SELECT c.*, r.pid, r.o AS run_o,
           row_number() OVER (PARTITION BY c.appointment_service_id ORDER BY r.o) AS k
    FROM comm c JOIN runs r ON CAST(c.created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN r.start_date AND r.end_date
  ) WHERE k = 1
), slips AS (
  SELECT pid, staff_id, any_value(run_o) AS run_o, count(*) AS total_services,
         CAST(sum(line_price) AS DECIMAL(18,2)) AS total_revenue,
         CAST(sum(commission_amount) AS DECIMAL(18,2)) AS commission_amount
  FROM claims GROUP BY 1, 2
), slip_reqs AS (
  SELECT q.* FROM p q JOIN slips s ON s.pid = q.pid AND s.staff_id = q.sid
  WHERE q.kind IN ('adjust_payslip', 'mark_payslip_paid') AND s.run_o < q.o
), adj AS (
  SELECT * FROM (
    SELECT pid, sid,
           CAST(round(coalesce(CASE WHEN json_type(body, '$.tipAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.tipAmount') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(18,2)) AS tip,
           CAST(round(coalesce(CASE WHEN json_type(body, '$.bonus') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.bonus') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(18,2)) AS bonus,
           CAST(round(coalesce(CASE WHEN json_type(body, '$.deduction') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.deduction') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(18,2)) AS deduction,
           row_number() OVER (PARTITION BY pid, sid ORDER BY o DESC) AS k
    FROM slip_reqs WHERE kind = 'adjust_payslip'
  ) WHERE k = 1
), pay AS (
  SELECT * FROM (
    SELECT pid, sid, json_extract_string(body, '$.paymentMethod') AS method,
           json_extract_string(body, '$.paymentNote') AS note, requested_at AS paid_at,
           min(o) OVER (PARTITION BY pid, sid) AS first_o,
           row_number() OVER (PARTITION BY pid, sid ORDER BY o DESC) AS k
    FROM slip_reqs WHERE kind = 'mark_payslip_paid'
  ) WHERE k = 1
), final AS (
  SELECT s.pid AS period_id, s.staff_id, s.total_services, s.total_revenue, s.commission_amount,
         coalesce(adj.tip, 0) AS tip_amount, coalesce(adj.bonus, 0) AS bonus, coalesce(adj.deduction, 0) AS deduction,
         CAST(s.commission_amount + coalesce(adj.tip, 0) + coalesce(adj.bonus, 0) - coalesce(adj.deduction, 0) AS DECIMAL(18,2)) AS net_pay,
         CASE WHEN pay.pid IS NOT NULL OR pm.pid IS NOT NULL THEN 'PAID' ELSE 'PENDING' END AS status,
         pay.method AS payment_method, pay.note AS payment_note,
         coalesce(pay.paid_at, CASE WHEN pm.pid IS NOT NULL AND (pay.first_o IS NULL OR pay.first_o > pm.o) THEN pm.at END) AS payment_date,
         pm.pid IS NOT NULL AND (pay.first_o IS NULL OR pay.first_o > pm.o) AS paid_by_period,
         adj.pid IS NOT NULL AS adjusted, pay.pid IS NOT NULL AS marked
  FROM slips s LEFT JOIN adj ON adj.pid = s.pid AND adj.sid = s.staff_id
  LEFT JOIN pay ON pay.pid = s.pid AND pay.sid = s.staff_id
  LEFT JOIN pm ON pm.pid = s.pid
)
