-- Money collected and refunded or voided by UTC date of paid_at in 2024.
SELECT CAST(coalesce(sum(amount) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(18,2)) AS payments_collected,
       CAST(coalesce(sum(amount) FILTER (WHERE status IN ('VOIDED', 'REFUNDED')), 0) AS DECIMAL(18,2)) AS refunds_voids
FROM payments
WHERE paid_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND paid_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
