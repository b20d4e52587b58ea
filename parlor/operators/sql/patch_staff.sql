-- Staff edits: phone locked to the id, merged role re-checked, absent fields kept.
WITH r AS (SELECT DISTINCT request_id, requested_at, target_id, body FROM api_requests WHERE kind = 'patch_staff'),
v AS (
  SELECT r.*, {'t': r.requested_at, 'r': r.request_id} AS o, s.role AS old_role,
         regexp_replace(coalesce(json_extract_string(body, '$.phone'), ''), '[^0-9]', '', 'g') AS raw,
         json_extract_string(body, '$.phone') IS NOT NULL AS phone_given,
         json_exists(body, '$.role') AS has_role,
         coalesce(json_extract_string(body, '$.role') IN ('OWNER', 'MANAGER', 'RECEPTIONIST', 'TECHNICIAN', 'STAFF'), false) AS role_valid
  FROM r JOIN staff s ON s.id = r.target_id
), w AS (
  SELECT *, phone_given AND (CASE WHEN length(raw) = 11 AND starts_with(raw, '1') THEN substr(raw, 2) ELSE raw END) <> target_id AS locked
  FROM v
), firsts AS (
  SELECT target_id, min(o) AS first_role FROM w WHERE NOT locked AND has_role AND role_valid GROUP BY 1
), ok AS (
  SELECT w.* FROM w LEFT JOIN firsts f ON f.target_id = w.target_id
  WHERE NOT locked AND CASE WHEN has_role THEN role_valid
                            ELSE coalesce(old_role IN ('OWNER', 'MANAGER', 'RECEPTIONIST', 'TECHNICIAN', 'STAFF'), false)
                                 OR coalesce(f.first_role < w.o, false) END
), f AS (
  SELECT target_id, count(*) AS n,
         bool_or(json_exists(body, '$.firstName')) AS s1, struct_extract(arg_max({'v': trim(json_extract_string(body, '$.firstName'))}, o) FILTER (WHERE json_exists(body, '$.firstName')), 'v') AS v1,
         bool_or(json_exists(body, '$.lastName')) AS s2, struct_extract(arg_max({'v': trim(json_extract_string(body, '$.lastName'))}, o) FILTER (WHERE json_exists(body, '$.lastName')), 'v') AS v2,
         bool_or(json_exists(body, '$.email')) AS s3, struct_extract(arg_max({'v': nullif(trim(json_extract_string(body, '$.email')), '')}, o) FILTER (WHERE json_exists(body, '$.email')), 'v') AS v3,
         bool_or(json_exists(body, '$.phone')) AS s4,
         bool_or(has_role) AS s5, struct_extract(arg_max({'v': json_extract_string(body, '$.role')}, o) FILTER (WHERE has_role), 'v') AS v5,
         bool_or(json_exists(body, '$.color')) AS s6, struct_extract(arg_max({'v': json_extract_string(body, '$.color')}, o) FILTER (WHERE json_exists(body, '$.color')), 'v') AS v6,
         bool_or(json_type(body, '$.isActive') = 'BOOLEAN') AS s7, struct_extract(arg_max({'v': CAST(json_extract_string(body, '$.isActive') AS BOOLEAN)}, o) FILTER (WHERE json_type(body, '$.isActive') = 'BOOLEAN'), 'v') AS v7
  FROM ok GROUP BY 1
)
SELECT s.id AS staff_id, CASE WHEN s1 THEN v1 ELSE s.first_name END AS first_name,
       CASE WHEN s2 THEN v2 ELSE s.last_name END AS last_name, CASE WHEN s3 THEN v3 ELSE s.email END AS email,
       CASE WHEN s4 THEN CASE WHEN length(s.id) = 10 THEN '(' || substr(s.id, 1, 3) || ') ' || substr(s.id, 4, 3) || '-' || substr(s.id, 7, 4) ELSE s.id END
            ELSE s.phone END AS phone,
       CASE WHEN s5 THEN v5 ELSE s.role END AS role, CASE WHEN s6 THEN v6 ELSE s.color END AS color,
       s.commission_rate, CASE WHEN s7 THEN v7 ELSE s.is_active END AS is_active, n AS patches_applied
FROM f JOIN staff s ON s.id = f.target_id
