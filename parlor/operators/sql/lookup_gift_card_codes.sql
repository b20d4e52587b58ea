-- Lookup requests resolved by exact code.
WITH r AS (
  SELECT DISTINCT request_id, json_extract_string(body, '$.code') AS code
  FROM api_requests WHERE kind = 'lookup_gift_card'
), c AS (
  SELECT code, arg_min(id, id) AS id, arg_min(status, id) AS status,
         arg_min(remaining_balance, id) AS remaining_balance
  FROM gift_cards GROUP BY code
)
SELECT r.request_id, r.code, c.code IS NOT NULL AS found, c.id AS gift_card_id, c.status,
       c.remaining_balance
FROM r LEFT JOIN c ON c.code = r.code
