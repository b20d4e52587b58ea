-- Purge of visits CANCELED before 2023-07-01: blocked when payments or ledger rows reference them.
WITH k AS (SELECT id FROM appointments WHERE status = 'CANCELED' AND appointment_date < DATE '2023-07-01'),
blocked AS (
  SELECT id FROM k WHERE id IN (SELECT appointment_id FROM payments WHERE appointment_id IS NOT NULL)
                      OR id IN (SELECT appointment_id FROM gift_card_transactions WHERE appointment_id IS NOT NULL)
), doomed AS (SELECT id FROM k WHERE id NOT IN (SELECT id FROM blocked)),
lines AS (SELECT id, appointment_id FROM appointment_services WHERE appointment_id IN (SELECT id FROM doomed)),
comm AS (
  SELECT DISTINCT c.id, coalesce(l.appointment_id, c.appointment_id) AS visit
  FROM service_commissions c LEFT JOIN lines l ON l.id = c.appointment_service_id
  WHERE c.appointment_id IN (SELECT id FROM doomed) OR c.appointment_service_id IN (SELECT id FROM lines)
)
SELECT k.id AS appointment_id, CASE WHEN k.id IN (SELECT id FROM blocked) THEN 'BLOCKED' ELSE 'DELETED' END AS outcome,
       CASE WHEN k.id IN (SELECT id FROM blocked) THEN 0
            ELSE (SELECT count(*) FROM appointment_participants p WHERE p.appointment_id = k.id) END AS deleted_participants,
       CASE WHEN k.id IN (SELECT id FROM blocked) THEN 0
            ELSE (SELECT count(*) FROM lines WHERE lines.appointment_id = k.id) END AS deleted_lines,
       CASE WHEN k.id IN (SELECT id FROM blocked) THEN 0
            ELSE (SELECT count(*) FROM comm WHERE comm.visit = k.id) END AS deleted_commissions
FROM k
