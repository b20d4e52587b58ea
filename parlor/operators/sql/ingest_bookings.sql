-- Visits of accepted bookings: defaults, line-price totals (canceled lines included) and private flag.
WITH b AS (
  SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'create_booking'
), ok AS (
  SELECT * FROM b WHERE request_id NOT IN (SELECT request_id FROM ({validate_bookings}))
), lines AS ({ingest_booking_lines}),
t AS (
  SELECT appointment_id, sum(price_snapshot) AS total, bool_or(is_private_booking) AS private, count(*) AS n
  FROM lines GROUP BY 1
), v AS (
  SELECT ok.*, CAST(round(coalesce(CASE WHEN json_type(body, '$.discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract_string(body, '$.discount') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(12,2)) AS discount,
         CAST(coalesce(t.total, 0) AS DECIMAL(12,2)) AS st, coalesce(t.private, false) AS hp,
         CAST(coalesce(t.n, 0) AS INTEGER) AS lc
  FROM ok LEFT JOIN t ON t.appointment_id = ok.target_id
)
SELECT target_id AS appointment_id, request_id,
       TRY_CAST(json_extract_string(body, '$.appointmentDate') AS DATE) AS appointment_date,
       TRY_CAST(json_extract_string(body, '$.startAt') AS TIMESTAMPTZ) AS start_at,
       TRY_CAST(json_extract_string(body, '$.endAt') AS TIMESTAMPTZ) AS end_at,
       CASE WHEN json_exists(body, '$.status') THEN json_extract_string(body, '$.status') ELSE 'SCHEDULED' END AS status,
       CASE WHEN json_exists(body, '$.source') THEN json_extract_string(body, '$.source') ELSE 'MANUAL' END AS source,
       'UNPAID' AS payment_status,
       CASE WHEN json_exists(body, '$.customerBooked') THEN CASE WHEN json_type(body, '$.customerBooked') = 'BOOLEAN'
            THEN CAST(json_extract_string(body, '$.customerBooked') AS BOOLEAN) END ELSE false END AS customer_booked,
       discount, st AS service_total, CAST(0 AS DECIMAL(12,2)) AS tax_total, CAST(0 AS DECIMAL(12,2)) AS tip_total,
       CAST(st - discount AS DECIMAL(12,2)) AS grand_total, hp AS has_private_booking,
       json_extract_string(body, '$.createdByStaffId') AS created_by_staff_id,
       CAST(json_array_length(body, '$.participants') AS INTEGER) AS participant_count, lc AS line_count,
       requested_at AS created_at
FROM v
