-- Customer edits: absent fields keep, null or empty clears, and a new phone must have no other owner
-- (exported, or claimed first by an earlier accepted patch).
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'patch_customer'),
v AS (
  SELECT r.*, {'t': r.requested_at, 'r': r.request_id} AS o, c.id AS cid, c.phone_digits AS c_digits,
         coalesce(json_extract_string(body, '$.phone'), '') <> '' AS phone_set,
         regexp_replace(coalesce(json_extract_string(body, '$.phone'), ''), '[^0-9]', '', 'g') AS raw,
         (json_exists(body, '$.firstName') AND trim(coalesce(json_extract_string(body, '$.firstName'), '')) = '')
           OR (json_exists(body, '$.lastName') AND trim(coalesce(json_extract_string(body, '$.lastName'), '')) = '') AS bad_name
  FROM r LEFT JOIN customers c ON c.id = r.target_id
), d AS (
  SELECT *, CASE WHEN NOT phone_set THEN NULL WHEN length(raw) = 11 AND starts_with(raw, '1') THEN substr(raw, 2) ELSE raw END AS digits
  FROM v
), owners AS (
  SELECT phone_digits, min(id) AS omin, max(id) AS omax FROM customers WHERE phone_digits IS NOT NULL GROUP BY 1
), w AS (
  SELECT d.*, coalesce(ow.omin IS NOT NULL AND (ow.omin <> d.target_id OR ow.omax <> d.target_id), false) AS other_owner,
         phone_set AND digits <> coalesce(c_digits, '') AS changes
  FROM d LEFT JOIN owners ow ON ow.phone_digits = d.digits
), claims AS (
  SELECT digits, arg_min(target_id, o) AS by, min(o) AS co FROM w
  WHERE cid IS NOT NULL AND NOT (phone_set AND digits = '') AND NOT bad_name AND changes AND NOT other_owner
  GROUP BY 1
), x AS (
  SELECT w.*, CASE WHEN cid IS NULL THEN 'NOT_FOUND'
                   WHEN w.phone_set AND w.digits = '' THEN 'INVALID_PHONE'
                   WHEN changes AND (other_owner OR (cl.by IS NOT NULL AND cl.by <> w.target_id AND cl.co < w.o)) THEN 'DUPLICATE_PHONE'
                   WHEN bad_name THEN 'MISSING_NAME' END AS reason
  FROM w LEFT JOIN claims cl ON cl.digits = w.digits
), ok AS (SELECT * FROM x WHERE reason IS NULL),
f AS (
  SELECT target_id, arg_max(request_id, o) AS request_id,
         bool_or(json_exists(body, '$.firstName')) AS s1, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.firstName')), '')}, o) FILTER (WHERE json_exists(body, '$.firstName')), 'v') AS v1,
         bool_or(json_exists(body, '$.lastName')) AS s2, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.lastName')), '')}, o) FILTER (WHERE json_exists(body, '$.lastName')), 'v') AS v2,
         bool_or(json_exists(body, '$.email')) AS s3, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.email')), '')}, o) FILTER (WHERE json_exists(body, '$.email')), 'v') AS v3,
         bool_or(phone_set) AS s4, struct_extract(arg_max({'v': digits}, o) FILTER (WHERE phone_set), 'v') AS v4,
         bool_or(json_exists(body, '$.visitCount')) AS s5, struct_extract(arg_max({'v': coalesce(CASE WHEN json_type(body, '$.visitCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.visitCount') AS INTEGER) END, 0)}, o) FILTER (WHERE json_exists(body, '$.visitCount')), 'v') AS v5,
         bool_or(json_exists(body, '$.loyaltyPoints')) AS s6, struct_extract(arg_max({'v': coalesce(CASE WHEN json_type(body, '$.loyaltyPoints') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(body, '$.loyaltyPoints') AS INTEGER) END, 0)}, o) FILTER (WHERE json_exists(body, '$.loyaltyPoints')), 'v') AS v6,
         bool_or(json_exists(body, '$.totalSpent')) AS s7, struct_extract(arg_max({'v': CAST(round(coalesce(CASE WHEN json_type(body, '$.totalSpent') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(body, '$.totalSpent') AS DECIMAL(30,10)) END, 0), 2) AS DECIMAL(12,2))}, o) FILTER (WHERE json_exists(body, '$.totalSpent')), 'v') AS v7,
         bool_or(json_type(body, '$.isActive') = 'BOOLEAN') AS s8, struct_extract(arg_max({'v': CAST(json_extract_string(body, '$.isActive') AS BOOLEAN)}, o) FILTER (WHERE json_type(body, '$.isActive') = 'BOOLEAN'), 'v') AS v8
  FROM ok GROUP BY 1
)
SELECT f.request_id, c.id AS customer_id, CASE WHEN s1 THEN v1 ELSE c.first_name END AS first_name,
       CASE WHEN s2 THEN v2 ELSE c.last_name END AS last_name,
       CASE WHEN s4 THEN CASE WHEN length(v4) = 10 THEN '(' || substr(v4, 1, 3) || ') ' || substr(v4, 4, 3) || '-' || substr(v4, 7, 4) ELSE v4 END
            ELSE c.phone END AS phone,
       CASE WHEN s4 THEN v4 ELSE c.phone_digits END AS phone_digits,
       CASE WHEN s3 THEN v3 ELSE c.email END AS email, c.birthday,
       CASE WHEN s6 THEN v6 ELSE c.loyalty_points END AS loyalty_points,
       CASE WHEN s5 THEN v5 ELSE c.visit_count END AS visit_count,
       CASE WHEN s7 THEN v7 ELSE c.total_spent END AS total_spent,
       CASE WHEN s8 THEN v8 ELSE c.is_active END AS is_active
FROM f JOIN customers c ON c.id = f.target_id
