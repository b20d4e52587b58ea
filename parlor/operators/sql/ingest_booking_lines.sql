-- Lines of accepted bookings with catalog snapshots and defaults; the rejected ones come from
-- the booking validation statement, spliced in below.
WITH b AS (
  SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'create_booking'
), ok AS (
  SELECT * FROM b WHERE request_id NOT IN (SELECT request_id FROM ({validate_bookings}))
), parts AS (
  SELECT ok.target_id, i + 1 AS pi, json_extract(ok.body, '$.participants[' || i || ']') AS p
  FROM ok, range(CAST(json_array_length(ok.body, '$.participants') AS BIGINT)) t(i)
), lines AS (
  SELECT parts.*, j + 1 AS li, json_extract(parts.p, '$.services[' || j || ']') AS l
  FROM parts, range(CAST(json_array_length(parts.p, '$.services') AS BIGINT)) t(j)
)
SELECT lines.target_id AS appointment_id, CAST(pi AS INTEGER) AS participant_index, CAST(li AS INTEGER) AS line_index,
       json_extract_string(p, '$.customerId') AS customer_id,
       json_extract_string(p, '$.customerName') AS customer_name_snapshot,
       json_extract_string(p, '$.customerPhone') AS customer_phone_snapshot,
       coalesce(json_type(p, '$.isVip') = 'BOOLEAN' AND CAST(json_extract_string(p, '$.isVip') AS BOOLEAN), false) AS is_vip_snapshot,
       CASE WHEN json_type(p, '$.positionNo') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(p, '$.positionNo') AS BIGINT) <> 0
            THEN CAST(json_extract_string(p, '$.positionNo') AS INTEGER) ELSE 1 END AS position_no,
       json_extract_string(l, '$.serviceId') AS service_id,
       s.name AS service_name_snapshot, s.category AS category_snapshot,
       CASE WHEN json_type(l, '$.durationMin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(trunc(CAST(json_extract_string(l, '$.durationMin') AS DECIMAL(30,10))) AS INTEGER)
            ELSE s.duration_min END AS duration_min_snapshot,
       CASE WHEN json_type(l, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(round(CAST(json_extract_string(l, '$.price') AS DECIMAL(30,10)), 2) AS DECIMAL(12,2))
            ELSE s.price END AS price_snapshot,
       CASE WHEN json_type(l, '$.supplyCharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(round(CAST(json_extract_string(l, '$.supplyCharge') AS DECIMAL(30,10)), 2) AS DECIMAL(12,2))
            ELSE s.supply_charge END AS supply_charge_snapshot,
       json_extract_string(l, '$.assignedStaffId') AS assigned_staff_id,
       json_extract_string(l, '$.assignedStaffName') AS assigned_staff_name,
       coalesce(json_type(l, '$.isPrivateBooking') = 'BOOLEAN'
                AND CAST(json_extract_string(l, '$.isPrivateBooking') AS BOOLEAN), false) AS is_private_booking,
       json_extract_string(l, '$.privateBookingStaffId') AS private_booking_staff_id,
       CASE WHEN json_type(l, '$.sequenceNo') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(l, '$.sequenceNo') AS BIGINT) <> 0
            THEN CAST(json_extract_string(l, '$.sequenceNo') AS INTEGER) ELSE 1 END AS sequence_no,
       CASE WHEN json_type(l, '$.parallelGroup') IN ('BIGINT', 'UBIGINT') AND CAST(json_extract_string(l, '$.parallelGroup') AS BIGINT) <> 0
            THEN CAST(json_extract_string(l, '$.parallelGroup') AS INTEGER) ELSE 1 END AS parallel_group,
       CASE WHEN json_exists(l, '$.status') THEN json_extract_string(l, '$.status') ELSE 'SCHEDULED' END AS status,
       json_extract_string(l, '$.notes') AS notes
FROM lines LEFT JOIN services s ON s.id = json_extract_string(l, '$.serviceId')
