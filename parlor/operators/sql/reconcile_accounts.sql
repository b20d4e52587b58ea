-- Cards, ledger entries, paid visits and commissions whose stored amount differs from what their rows give.
WITH e AS (SELECT *, CASE upper(transaction_type) WHEN 'ISSUE' THEN amount WHEN 'REDEEM' THEN -amount END AS signed FROM gift_card_transactions),
c AS (
  SELECT 'CARD' AS check_name, g.id AS row_id, remaining_balance AS actual,
         coalesce((SELECT sum(signed) FROM e WHERE e.gift_card_id = g.id), 0) AS expected FROM gift_cards g
  UNION ALL SELECT 'ENTRY', id, balance_after, balance_before + signed FROM e WHERE signed IS NOT NULL
  UNION ALL SELECT 'VISIT', a.id, coalesce((SELECT sum(amount) FROM payments p WHERE p.appointment_id = a.id AND p.status = 'PAID'), 0), grand_total
            FROM appointments a WHERE payment_status = 'PAID'
  UNION ALL SELECT 'COMMISSION', id, commission_amount, round(CAST(line_price * commission_rate AS DECIMAL(30,4)) * 0.01, 2) FROM service_commissions
)
SELECT check_name, row_id, CAST(actual AS DECIMAL(18,2)) AS actual, CAST(expected AS DECIMAL(18,2)) AS expected,
       CAST(actual - expected AS DECIMAL(18,2)) AS difference
FROM c WHERE actual <> expected
