-- Users per first-ever payment day.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT fd AS day, count(*) AS new_payers
FROM (SELECT user_id, min(CAST(payment_date AS DATE)) AS fd FROM user_payments WHERE user_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY user_id)
GROUP BY fd
