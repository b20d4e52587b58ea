-- Daily totals per upper-cased method over every PAID, VOIDED or REFUNDED payment.
SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS date, coalesce(upper(method), 'UNKNOWN') AS method,
       count(*) FILTER (WHERE status = 'PAID') AS paid_count,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(18,2)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('VOIDED', 'REFUNDED')), 0) AS DECIMAL(18,2)) AS refund_void_amount
FROM payments WHERE status IN ('PAID', 'VOIDED', 'REFUNDED')
GROUP BY 1, 2
ORDER BY 1, 2
