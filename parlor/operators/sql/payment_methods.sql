-- PAID tenders of 2024 (UTC date of paid_at) per upper-cased method.
SELECT coalesce(upper(method), 'UNKNOWN') AS method,
       count(*) AS count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM payments
WHERE status = 'PAID'
  AND paid_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND paid_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1
ORDER BY amount DESC, count DESC, method
