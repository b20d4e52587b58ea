-- Closed records: kept where another row refers to them, else deleted with the rows that depend on them.
WITH supplies AS ({current_supplies}), bom AS ({bill_of_materials}),
keys AS (
  SELECT 'customer' AS entity, id AS entity_id, id IN (
    SELECT customer_id FROM appointments WHERE customer_id IS NOT NULL UNION ALL SELECT customer_id FROM appointment_participants WHERE customer_id IS NOT NULL
    UNION ALL SELECT customer_id FROM payments WHERE customer_id IS NOT NULL UNION ALL SELECT customer_id FROM gift_cards WHERE customer_id IS NOT NULL) AS used,
    0 AS children FROM customers WHERE NOT is_active
  UNION ALL SELECT 'service', id, id IN (SELECT service_id FROM appointment_services WHERE service_id IS NOT NULL
    UNION ALL SELECT service_id FROM service_commissions WHERE service_id IS NOT NULL), (SELECT count(*) FROM bom WHERE service_id = s.id)
    FROM services s WHERE NOT is_active
  UNION ALL SELECT 'supply', supply_id, false, (SELECT count(*) FROM bom WHERE bom.supply_id = s.supply_id) FROM supplies s WHERE NOT is_active
  UNION ALL SELECT 'gift_card', id, id IN (SELECT gift_card_id FROM payments WHERE gift_card_id IS NOT NULL),
    (SELECT count(*) FROM gift_card_transactions WHERE gift_card_id = g.id) FROM gift_cards g WHERE status <> 'ACTIVE'
  UNION ALL SELECT 'payroll_period', id, false, 0 FROM payroll_periods WHERE status = 'PAID' AND end_date < DATE '2023-07-01'
)
SELECT entity, entity_id, CASE WHEN used THEN 'BLOCKED' ELSE 'DELETED' END AS outcome, CASE WHEN used THEN 0 ELSE children END AS deleted_children
FROM keys
