-- Entities archived by archive requests: state before the first accepted request and its time.
WITH r AS (SELECT DISTINCT request_id, requested_at, kind, target_id FROM api_requests
           WHERE kind IN ('archive_customer', 'archive_staff', 'archive_service')),
e AS (
  SELECT 'archive_customer' AS kind, 'customer' AS entity, id, is_active FROM customers
  UNION ALL SELECT 'archive_staff', 'staff', id, is_active FROM staff
  UNION ALL SELECT 'archive_service', 'service', id, is_active FROM services
)
SELECT e.entity, e.id AS entity_id, any_value(e.is_active) AS was_active, min(r.requested_at) AS archived_at
FROM r JOIN e ON e.kind = r.kind AND e.id = r.target_id
GROUP BY 1, 2
