-- Gift cards sold and redeemed on 2024-12-14 (UTC dates) and the current liability.
SELECT (SELECT CAST(coalesce(sum(initial_balance), 0) AS DECIMAL(18,2)) FROM gift_cards
        WHERE created_at >= TIMESTAMPTZ '2024-12-14 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-12-15 00:00:00+00') AS sold,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) FROM gift_card_transactions
        WHERE created_at >= TIMESTAMPTZ '2024-12-14 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-12-15 00:00:00+00'
          AND upper(transaction_type) = 'REDEEM') AS redeemed,
       (SELECT CAST(coalesce(sum(remaining_balance), 0) AS DECIMAL(18,2)) FROM gift_cards
        WHERE status = 'ACTIVE') AS outstanding
