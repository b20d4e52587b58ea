-- issue_gift_card requests: amount above 0 and a known customer (when given) make an ACTIVE card.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'issue_gift_card'),
v AS (
  SELECT *, CASE WHEN json_type(body, '$.initialBalance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN CAST(json_extract_string(body, '$.initialBalance') AS DECIMAL(30,10)) END AS amt,
         json_extract_string(body, '$.customerId') AS cid
  FROM r
), w AS (
  SELECT v.*, CASE WHEN amt IS NULL OR amt <= 0 THEN 'INVALID_AMOUNT'
                   WHEN cid IS NOT NULL AND cid NOT IN (SELECT id FROM customers) THEN 'UNKNOWN_CUSTOMER' END AS reason
  FROM v
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN target_id END AS gift_card_id,
       CASE WHEN reason IS NULL THEN cid END AS customer_id,
       CASE WHEN reason IS NULL THEN CAST(round(amt, 2) AS DECIMAL(12,2)) END AS initial_balance,
       CASE WHEN reason IS NULL THEN CAST(round(amt, 2) AS DECIMAL(12,2)) END AS remaining_balance,
       CASE WHEN reason IS NULL THEN 'ACTIVE' END AS status,
       CASE WHEN reason IS NULL THEN requested_at END AS purchased_at,
       CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.expiresAt') AS TIMESTAMPTZ) END AS expires_at
FROM w
