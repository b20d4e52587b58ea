-- Rejected create_booking requests with the first rule broken: booking fields, then participant
-- by participant (name, services, service ids), then a null status, then line by line (service, staff).
WITH b AS (SELECT DISTINCT request_id, target_id, body FROM api_requests WHERE kind = 'create_booking'),
parts AS (
  SELECT b.request_id, i + 1 AS pi, json_extract(b.body, '$.participants[' || i || ']') AS p
  FROM b, range(CASE WHEN json_type(b.body, '$.participants') = 'ARRAY'
                     THEN CAST(json_array_length(b.body, '$.participants') AS BIGINT) ELSE 0 END) t(i)
), lines AS (
  SELECT parts.request_id, parts.pi, j + 1 AS li, json_extract(parts.p, '$.services[' || j || ']') AS l
  FROM parts, range(CASE WHEN json_type(parts.p, '$.services') = 'ARRAY'
                         THEN CAST(json_array_length(parts.p, '$.services') AS BIGINT) ELSE 0 END) t(j)
), failures AS (
  SELECT request_id, {'s': 1, 'a': 0, 'b': 0, 'c': 0} AS k, 'MISSING_DATE' AS reason FROM b
  WHERE coalesce(json_extract_string(body, '$.appointmentDate'), '') = ''
  UNION ALL
  SELECT request_id, {'s': 2, 'a': 0, 'b': 0, 'c': 0}, 'MISSING_TIMES' FROM b
  WHERE coalesce(json_extract_string(body, '$.startAt'), '') = ''
     OR coalesce(json_extract_string(body, '$.endAt'), '') = ''
  UNION ALL
  SELECT request_id, {'s': 3, 'a': 0, 'b': 0, 'c': 0}, 'NO_PARTICIPANTS' FROM b
  WHERE coalesce(json_type(body, '$.participants'), '') <> 'ARRAY' OR json_array_length(body, '$.participants') = 0
  UNION ALL
  SELECT request_id, {'s': 4, 'a': pi, 'b': 1, 'c': 0}, 'MISSING_NAME' FROM parts
  WHERE trim(coalesce(json_extract_string(p, '$.customerName'), '')) = ''
  UNION ALL
  SELECT request_id, {'s': 4, 'a': pi, 'b': 2, 'c': 0}, 'NO_SERVICES' FROM parts
  WHERE coalesce(json_type(p, '$.services'), '') <> 'ARRAY' OR json_array_length(p, '$.services') = 0
  UNION ALL
  SELECT request_id, {'s': 4, 'a': pi, 'b': 3, 'c': li}, 'MISSING_SERVICE_ID' FROM lines
  WHERE coalesce(json_extract_string(l, '$.serviceId'), '') = ''
  UNION ALL
  SELECT request_id, {'s': 5, 'a': 0, 'b': 0, 'c': 0}, 'NULL_STATUS' FROM b
  WHERE json_type(body, '$.status') = 'NULL'
  UNION ALL
  SELECT request_id, {'s': 6, 'a': pi, 'b': li, 'c': 1}, 'UNKNOWN_SERVICE' FROM lines
  WHERE coalesce(json_extract_string(l, '$.serviceId'), '') NOT IN (SELECT id FROM services)
  UNION ALL
  SELECT request_id, {'s': 6, 'a': pi, 'b': li, 'c': 2}, 'UNKNOWN_STAFF' FROM lines
  WHERE json_extract_string(l, '$.assignedStaffId') IS NOT NULL
    AND json_extract_string(l, '$.assignedStaffId') NOT IN (SELECT id FROM staff)
)
SELECT f.request_id, b.target_id AS booking_id, arg_min(f.reason, f.k) AS reason
FROM failures f JOIN b ON b.request_id = f.request_id
GROUP BY f.request_id, b.target_id
