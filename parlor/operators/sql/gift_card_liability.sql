-- Remaining balance of ACTIVE cards.
SELECT CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(18,2)) AS liability
FROM gift_cards WHERE status = 'ACTIVE'
