-- Every customer's completed visits: how many, their totals and the last one; changed where the stored values differ.
WITH s AS (
  SELECT c.id, count(a.id) AS n, coalesce(sum(a.grand_total), 0) AS spent, max(a.start_at) AS last
  FROM customers c LEFT JOIN appointments a ON a.status = 'COMPLETED' AND a.id IN (
    SELECT appointment_id FROM appointment_participants p WHERE p.customer_id = c.id)
  GROUP BY c.id
)
SELECT c.id AS customer_id, n AS visit_count, CAST(spent AS DECIMAL(18,2)) AS total_spent, last AS last_visit_at,
       c.visit_count <> n OR c.total_spent <> spent OR c.last_visit_at IS DISTINCT FROM last AS changed
FROM customers c JOIN s ON s.id = c.id
