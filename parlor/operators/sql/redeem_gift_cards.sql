-- Redemptions decided request by request per card as a recursive fold: no partial redemption,
-- USED at zero; cards issued by requests are redeemable from their issue time.
WITH RECURSIVE
r AS (
  SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'redeem_gift_card'
), req AS (
  SELECT request_id, requested_at, target_id,
         CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(round(CAST(json_extract_string(body, '$.amount') AS DECIMAL(30,10)), 2) AS DECIMAL(12,2)) END AS amount
  FROM r
), issued AS (
  SELECT DISTINCT target_id AS id,
         CAST(round(CAST(json_extract_string(body, '$.initialBalance') AS DECIMAL(30,10)), 2) AS DECIMAL(12,2)) AS bal,
         TRY_CAST(json_extract_string(body, '$.expiresAt') AS TIMESTAMPTZ) AS expires_at, requested_at AS avail_from
  FROM api_requests
  WHERE kind = 'issue_gift_card' AND json_type(body, '$.initialBalance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND CAST(json_extract_string(body, '$.initialBalance') AS DECIMAL(30,10)) > 0
    AND (json_extract_string(body, '$.customerId') IS NULL
         OR json_extract_string(body, '$.customerId') IN (SELECT id FROM customers))
), cards AS (
  SELECT id, remaining_balance AS bal, status, expires_at, CAST(NULL AS TIMESTAMPTZ) AS avail_from FROM gift_cards
  UNION ALL
  SELECT id, bal, 'ACTIVE', expires_at, avail_from FROM issued WHERE id NOT IN (SELECT id FROM gift_cards)
), known AS (
  SELECT q.*, c.bal AS bal0, c.status AS status0, c.expires_at,
         row_number() OVER (PARTITION BY q.target_id ORDER BY q.requested_at, q.request_id) AS seq
  FROM req q JOIN cards c ON c.id = q.target_id
  WHERE c.avail_from IS NULL OR c.avail_from <= q.requested_at
), steps AS (
  SELECT k.target_id, k.seq, k.request_id, k.amount, k.bal0 AS before, k.status0 AS status_before,
         CASE WHEN k.amount IS NULL OR k.amount <= 0 THEN 'INVALID_AMOUNT'
              WHEN k.status0 <> 'ACTIVE' THEN 'NOT_ACTIVE'
              WHEN k.expires_at < k.requested_at THEN 'EXPIRED'
              WHEN k.amount > k.bal0 THEN 'INSUFFICIENT_BALANCE' END AS reason,
         k.expires_at
  FROM known k WHERE k.seq = 1
  UNION ALL
  SELECT k.target_id, k.seq, k.request_id, k.amount,
         CASE WHEN s.reason IS NULL THEN s.before - s.amount ELSE s.before END,
         CASE WHEN s.reason IS NULL AND s.before - s.amount = 0 THEN 'USED' ELSE s.status_before END,
         CASE WHEN k.amount IS NULL OR k.amount <= 0 THEN 'INVALID_AMOUNT'
              WHEN (CASE WHEN s.reason IS NULL AND s.before - s.amount = 0 THEN 'USED' ELSE s.status_before END) <> 'ACTIVE' THEN 'NOT_ACTIVE'
              WHEN k.expires_at < k.requested_at THEN 'EXPIRED'
              WHEN k.amount > (CASE WHEN s.reason IS NULL THEN s.before - s.amount ELSE s.before END) THEN 'INSUFFICIENT_BALANCE' END,
         k.expires_at
  FROM steps s JOIN known k ON k.target_id = s.target_id AND k.seq = s.seq + 1
)
SELECT request_id, target_id AS gift_card_id, reason IS NULL AS accepted, reason, amount,
       CAST(before AS DECIMAL(12,2)) AS balance_before,
       CAST(CASE WHEN reason IS NULL THEN before - amount ELSE before END AS DECIMAL(12,2)) AS balance_after,
       CASE WHEN reason IS NULL AND before - amount = 0 THEN 'USED' ELSE status_before END AS status_after
FROM steps
UNION ALL
SELECT q.request_id, q.target_id, false,
       CASE WHEN q.amount IS NULL OR q.amount <= 0 THEN 'INVALID_AMOUNT' ELSE 'NOT_FOUND' END,
       q.amount, CAST(NULL AS DECIMAL(12,2)), CAST(NULL AS DECIMAL(12,2)), CAST(NULL AS VARCHAR)
FROM req q WHERE q.request_id NOT IN (SELECT request_id FROM known)
