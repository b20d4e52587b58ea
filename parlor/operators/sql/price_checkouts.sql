-- Tax before discount, tip and grand total of each checkout of a known visit.
WITH r AS (SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'checkout'),
n AS (
  SELECT r.request_id, r.target_id, a.service_total, CAST(coalesce(a.discount, 0) AS DECIMAL(12,2)) AS discount,
         CASE WHEN json_type(body, '$.taxRate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(body, '$.taxRate') AS DECIMAL(20,10)) ELSE 0 END AS rate,
         CASE WHEN json_type(body, '$.tip') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(body, '$.tip') AS DECIMAL(30,10)) ELSE 0 END AS tip,
         coalesce(list_sum(list_transform(json_extract(body, '$.payments[*].amount'),
                  lambda x: TRY_CAST(CAST(x AS VARCHAR) AS DECIMAL(30,10)))), 0) AS tenders
  FROM r JOIN appointments a ON a.id = r.target_id
)
SELECT request_id, target_id AS appointment_id, service_total, discount,
       CAST(round(service_total * rate, 2) AS DECIMAL(12,2)) AS tax,
       CAST(round(tip, 2) AS DECIMAL(12,2)) AS tip,
       CAST(service_total + round(service_total * rate, 2) + round(tip, 2) - discount AS DECIMAL(12,2)) AS grand_total,
       CAST(round(tenders, 2) AS DECIMAL(12,2)) AS tender_total
FROM n
