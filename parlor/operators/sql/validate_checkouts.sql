-- Checkout requests failing a check that needs no other checkout, with the first failed rule.
WITH r AS (SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'checkout'),
ready AS (
  SELECT appointment_id, count(*) AS n,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'CANCELED')) AS open
  FROM appointment_services GROUP BY 1
), tenders AS (
  SELECT r.request_id, i + 1 AS ti, json_extract(r.body, '$.payments[' || i || ']') AS x
  FROM r, range(CASE WHEN json_type(r.body, '$.payments') = 'ARRAY'
                     THEN CAST(json_array_length(r.body, '$.payments') AS BIGINT) ELSE 0 END) t(i)
), tv AS (
  SELECT *, upper(trim(coalesce(json_extract_string(x, '$.method'), ''))) AS method,
         trim(coalesce(json_extract_string(x, '$.giftCardCode'), '')) AS code,
         CASE WHEN json_type(x, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(x, '$.amount') AS DECIMAL(30,10)) END AS amount
  FROM tenders
), tf AS (
  SELECT request_id, {'i': ti, 'k': 1} AS k, 'MISSING_METHOD' AS reason FROM tv WHERE method = ''
  UNION ALL SELECT request_id, {'i': ti, 'k': 2}, 'INVALID_AMOUNT' FROM tv WHERE amount IS NULL OR amount <= 0
  UNION ALL SELECT request_id, {'i': ti, 'k': 3}, 'MISSING_CODE' FROM tv WHERE method = 'GIFT_CARD' AND code = ''
  UNION ALL SELECT request_id, {'i': ti, 'k': 4}, 'CARD_NOT_FOUND' FROM tv
            WHERE method = 'GIFT_CARD' AND code <> '' AND code NOT IN (SELECT code FROM gift_cards)
), first_tf AS (SELECT request_id, arg_min(reason, k) AS reason FROM tf GROUP BY 1),
totals AS (SELECT request_id, CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(12,2)) AS tender_total FROM tv GROUP BY 1),
v AS (
  SELECT r.request_id, r.target_id, a.id AS aid, a.status, a.payment_status, ready.n, ready.open,
         CASE WHEN json_type(r.body, '$.payments') = 'ARRAY' THEN json_array_length(r.body, '$.payments') ELSE 0 END AS np,
         coalesce(totals.tender_total, 0) AS tender_total,
         CAST(a.service_total
              + round(a.service_total * CASE WHEN json_type(r.body, '$.taxRate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN CAST(json_extract_string(r.body, '$.taxRate') AS DECIMAL(20,10)) ELSE 0 END, 2)
              + round(CASE WHEN json_type(r.body, '$.tip') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN CAST(json_extract_string(r.body, '$.tip') AS DECIMAL(30,10)) ELSE 0 END, 2)
              - coalesce(a.discount, 0) AS DECIMAL(12,2)) AS grand_total,
         first_tf.reason AS tender_reason
  FROM r LEFT JOIN appointments a ON a.id = r.target_id
  LEFT JOIN ready ON ready.appointment_id = r.target_id
  LEFT JOIN totals ON totals.request_id = r.request_id
  LEFT JOIN first_tf ON first_tf.request_id = r.request_id
), w AS (
  SELECT request_id, target_id,
         CASE WHEN aid IS NULL THEN 'NOT_FOUND'
              WHEN status = 'CANCELED' THEN 'CANCELED'
              WHEN payment_status = 'PAID' THEN 'ALREADY_PAID'
              WHEN coalesce(n, 0) = 0 THEN 'NO_LINES'
              WHEN open > 0 THEN 'INCOMPLETE'
              WHEN np = 0 THEN 'NO_PAYMENTS'
              WHEN tender_total <> grand_total THEN 'TOTAL_MISMATCH'
              ELSE tender_reason END AS reason
  FROM v
)
SELECT request_id, target_id AS appointment_id, reason FROM w WHERE reason IS NOT NULL
