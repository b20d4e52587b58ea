-- The daily summary for every date of 2024, from per-date, per-week and per-month aggregates.
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), aa AS (
  SELECT appointment_date, grand_total FROM appointments WHERE coalesce(status, '') NOT IN ('CANCELED', 'NO_SHOW')
), dayrev AS (SELECT appointment_date AS date, sum(grand_total) AS s FROM aa GROUP BY 1),
weekrev AS (SELECT date_trunc('week', appointment_date) AS wk, sum(grand_total) AS s FROM aa GROUP BY 1),
monthrev AS (SELECT date_trunc('month', appointment_date) AS mo, sum(grand_total) AS s FROM aa GROUP BY 1),
metrics AS (
  SELECT appointment_date AS date, count(*) AS n,
         avg(CAST(grand_total AS DOUBLE)) FILTER (WHERE grand_total <> 0) AS avg_ticket,
         count(*) FILTER (WHERE source = 'WALK_IN') AS walk_in,
         count(*) FILTER (WHERE source IS DISTINCT FROM 'WALK_IN') AS booked,
         count(*) FILTER (WHERE has_private_booking) AS private,
         count(*) FILTER (WHERE payment_status = 'UNPAID') AS unpaid,
         count(*) FILTER (WHERE payment_status = 'PARTIAL') AS partial,
         count(*) FILTER (WHERE status = 'CANCELED' AND CAST(updated_at AT TIME ZONE 'UTC' AS DATE) = appointment_date) AS same_day
  FROM appointments WHERE coalesce(status, '') <> 'NO_SHOW' GROUP BY 1
), lines AS (
  SELECT a.appointment_date AS date,
         coalesce(sum(l.duration_min_snapshot) FILTER (WHERE l.assigned_staff_id IS NOT NULL), 0) AS booked_min,
         count(*) FILTER (WHERE l.is_upsell) AS upsell_n, sum(l.price_snapshot) FILTER (WHERE l.is_upsell) AS upsell_r
  FROM appointment_services l JOIN appointments a ON a.id = l.appointment_id
  WHERE coalesce(l.status, '') <> 'CANCELED' GROUP BY 1
), techs AS (
  SELECT greatest(count(*), 1) AS n FROM staff WHERE is_active AND role IN ('OWNER', 'MANAGER', 'TECHNICIAN')
), sold AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, sum(initial_balance) AS s FROM gift_cards GROUP BY 1
), redeemed AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, sum(amount) AS s FROM gift_card_transactions
  WHERE upper(transaction_type) = 'REDEEM' GROUP BY 1
), reassigned AS (
  SELECT CAST(overridden_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n FROM appointment_services
  WHERE overridden_at IS NOT NULL GROUP BY 1
), cust AS (SELECT count(*) FILTER (WHERE is_active) AS n FROM customers),
outstanding AS (SELECT coalesce(sum(remaining_balance), 0) AS s FROM gift_cards WHERE status = 'ACTIVE')
SELECT d.date,
       CAST(coalesce(dayrev.s, 0) AS DECIMAL(18,2)) AS day_revenue,
       CAST(coalesce(weekrev.s, 0) AS DECIMAL(18,2)) AS week_revenue,
       CAST(coalesce(monthrev.s, 0) AS DECIMAL(18,2)) AS month_revenue,
       cust.n AS total_customers, coalesce(m.n, 0) AS total_appointments,
       coalesce(m.avg_ticket, 0) AS average_ticket, coalesce(m.walk_in, 0) AS walk_in_count,
       coalesce(m.booked, 0) AS booked_count, coalesce(m.private, 0) AS private_booking_count,
       coalesce(m.unpaid, 0) AS unpaid_count, coalesce(m.partial, 0) AS partial_count,
       coalesce(m.same_day, 0) AS same_day_cancellation_count,
       CAST(((20000 * coalesce(l.booked_min, 0) + 480 * techs.n) // (2 * 480 * techs.n)) / 100.0 AS DECIMAL(10,2)) AS utilization_pct,
       CAST(coalesce(sold.s, 0) AS DECIMAL(18,2)) AS sold, CAST(coalesce(redeemed.s, 0) AS DECIMAL(18,2)) AS redeemed,
       CAST(outstanding.s AS DECIMAL(18,2)) AS outstanding,
       coalesce(l.upsell_n, 0) AS upsell_count, CAST(coalesce(l.upsell_r, 0) AS DECIMAL(18,2)) AS upsell_revenue,
       coalesce(reassigned.n, 0) AS reassigned_lines
FROM days d
LEFT JOIN dayrev ON dayrev.date = d.date
LEFT JOIN weekrev ON weekrev.wk = date_trunc('week', d.date)
LEFT JOIN monthrev ON monthrev.mo = date_trunc('month', d.date)
LEFT JOIN metrics m ON m.date = d.date
LEFT JOIN lines l ON l.date = d.date
LEFT JOIN sold ON sold.date = d.date
LEFT JOIN redeemed ON redeemed.date = d.date
LEFT JOIN reassigned ON reassigned.date = d.date
CROSS JOIN techs CROSS JOIN cust CROSS JOIN outstanding
ORDER BY d.date
