-- Brute-force search: every trimmed term against every active customer; exact phone first, then newest.
WITH r AS (
  SELECT DISTINCT request_id, trim(json_extract_string(body, '$.q')) AS term
  FROM api_requests WHERE kind = 'search_customers'
), t AS (
  SELECT request_id, term,
         CASE WHEN length(regexp_replace(term, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(term, '[^0-9]', '', 'g'), '1')
              THEN substr(regexp_replace(term, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(term, '[^0-9]', '', 'g') END AS digits
  FROM r WHERE coalesce(term, '') <> ''
), c AS (
  SELECT id, trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS full_name, phone_digits, email,
         created_at
  FROM customers WHERE is_active
), m AS (
  SELECT t.request_id, c.*, t.digits <> '' AND coalesce(c.phone_digits = t.digits, false) AS exact
  FROM t JOIN c ON CASE WHEN t.digits <> ''
                        THEN coalesce(contains(c.phone_digits, t.digits), false)
                             OR contains(lower(c.full_name), lower(t.term))
                             OR coalesce(contains(lower(c.email), lower(t.term)), false)
                        ELSE contains(lower(c.full_name), lower(t.term)) END
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY exact DESC, created_at DESC, id) AS rank FROM m
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id AS customer_id, full_name, phone_digits
FROM ranked WHERE rank <= 20
ORDER BY request_id, rank
