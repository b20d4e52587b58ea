-- Digits, display form and validity of every customer phone.
WITH d AS (
  SELECT id, phone, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS raw_digits FROM customers
), n AS (
  SELECT id, phone,
         CASE WHEN length(raw_digits) = 11 AND starts_with(raw_digits, '1') THEN substr(raw_digits, 2)
              ELSE raw_digits END AS digits
  FROM d
)
SELECT id AS customer_id, phone, digits,
       CASE WHEN length(digits) = 10
            THEN '(' || substr(digits, 1, 3) || ') ' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4)
            ELSE digits END AS display,
       length(digits) = 10 AS is_valid
FROM n
