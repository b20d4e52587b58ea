-- Each card with its ledger entries, newest first.
SELECT c.id AS gift_card_id, c.code, c.customer_id, c.initial_balance, c.remaining_balance, c.status,
       c.purchased_at, c.expires_at,
       coalesce((SELECT list({'transaction_id': t.id, 'transaction_type': t.transaction_type,
                              'amount': t.amount, 'balance_before': t.balance_before,
                              'balance_after': t.balance_after, 'appointment_id': t.appointment_id,
                              'created_at': t.created_at} ORDER BY t.created_at DESC, t.id DESC)
                 FROM gift_card_transactions t WHERE t.gift_card_id = c.id), []) AS transactions
FROM gift_cards c
