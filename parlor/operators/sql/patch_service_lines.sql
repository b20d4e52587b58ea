-- Line edits in request order: checks on duration, amounts and status; absent fields keep their value.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'patch_service_line'),
v AS (
  SELECT r.*, {'t': requested_at, 'r': request_id} AS o,
         CASE WHEN json_type(body, '$.durationMin') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.durationMin') AS DECIMAL(30,10)) END AS d,
         CASE WHEN json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.price') AS DECIMAL(30,10)) END AS p,
         CASE WHEN json_type(body, '$.supplyCharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.supplyCharge') AS DECIMAL(30,10)) END AS sc
  FROM r WHERE target_id IN (SELECT id FROM appointment_services)
), ok AS (
  SELECT * FROM v
  WHERE NOT (json_exists(body, '$.durationMin') AND (d IS NULL OR d <= 0))
    AND NOT (json_exists(body, '$.price') AND coalesce(p < 0, false))
    AND NOT (json_exists(body, '$.supplyCharge') AND coalesce(sc < 0, false))
    AND NOT (json_exists(body, '$.status') AND json_type(body, '$.status') = 'NULL')
), f AS (
  SELECT target_id, count(*) AS n,
         bool_or(json_exists(body, '$.assignedStaffId')) AS s1, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.assignedStaffId')), '')}, o) FILTER (WHERE json_exists(body, '$.assignedStaffId')), 'v') AS v1,
         bool_or(json_exists(body, '$.assignedStaffName')) AS s2, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.assignedStaffName')), '')}, o) FILTER (WHERE json_exists(body, '$.assignedStaffName')), 'v') AS v2,
         bool_or(json_exists(body, '$.isPrivateBooking')) AS s3, struct_extract(arg_max({'v': coalesce(json_type(body, '$.isPrivateBooking') = 'BOOLEAN' AND CAST(json_extract_string(body, '$.isPrivateBooking') AS BOOLEAN), false)}, o) FILTER (WHERE json_exists(body, '$.isPrivateBooking')), 'v') AS v3,
         bool_or(json_exists(body, '$.privateBookingStaffId')) AS s4, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.privateBookingStaffId')), '')}, o) FILTER (WHERE json_exists(body, '$.privateBookingStaffId')), 'v') AS v4,
         bool_or(json_exists(body, '$.sequenceNo')) AS s5, struct_extract(arg_max({'v': TRY_CAST(json_extract_string(body, '$.sequenceNo') AS INTEGER)}, o) FILTER (WHERE json_exists(body, '$.sequenceNo')), 'v') AS v5,
         bool_or(json_exists(body, '$.parallelGroup')) AS s6, struct_extract(arg_max({'v': TRY_CAST(json_extract_string(body, '$.parallelGroup') AS INTEGER)}, o) FILTER (WHERE json_exists(body, '$.parallelGroup')), 'v') AS v6,
         bool_or(json_exists(body, '$.notes')) AS s7, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.notes')), '')}, o) FILTER (WHERE json_exists(body, '$.notes')), 'v') AS v7,
         bool_or(json_exists(body, '$.durationMin')) AS s8, struct_extract(arg_max({'v': CAST(trunc(d) AS INTEGER)}, o) FILTER (WHERE json_exists(body, '$.durationMin')), 'v') AS v8,
         bool_or(json_exists(body, '$.price')) AS s9, struct_extract(arg_max({'v': CAST(round(coalesce(p, 0), 2) AS DECIMAL(12,2))}, o) FILTER (WHERE json_exists(body, '$.price')), 'v') AS v9,
         bool_or(json_exists(body, '$.supplyCharge')) AS s10, struct_extract(arg_max({'v': CAST(round(coalesce(sc, 0), 2) AS DECIMAL(12,2))}, o) FILTER (WHERE json_exists(body, '$.supplyCharge')), 'v') AS v10,
         bool_or(json_exists(body, '$.status')) AS s11, struct_extract(arg_max({'v': trim(json_extract_string(body, '$.status'))}, o) FILTER (WHERE json_exists(body, '$.status')), 'v') AS v11
  FROM ok GROUP BY 1
)
SELECT l.id AS line_id, l.appointment_id,
       CASE WHEN s1 THEN v1 ELSE l.assigned_staff_id END AS assigned_staff_id,
       CASE WHEN s2 THEN v2 ELSE l.assigned_staff_name END AS assigned_staff_name,
       CASE WHEN s3 THEN v3 ELSE l.is_private_booking END AS is_private_booking,
       CASE WHEN s4 THEN v4 ELSE l.private_booking_staff_id END AS private_booking_staff_id,
       CASE WHEN s5 THEN v5 ELSE l.sequence_no END AS sequence_no,
       CASE WHEN s6 THEN v6 ELSE l.parallel_group END AS parallel_group,
       CASE WHEN s7 THEN v7 ELSE l.notes END AS notes,
       CASE WHEN s8 THEN v8 ELSE l.duration_min_snapshot END AS duration_min_snapshot,
       CASE WHEN s9 THEN v9 ELSE l.price_snapshot END AS price_snapshot,
       CASE WHEN s10 THEN v10 ELSE l.supply_charge_snapshot END AS supply_charge_snapshot,
       CASE WHEN s11 THEN v11 ELSE l.status END AS status,
       n AS patches_applied
FROM f JOIN appointment_services l ON l.id = f.target_id
