-- First payment day and payment rows of every registered payer.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT user_id, min(CAST(payment_date AS DATE)) AS first_payment_day, count(*) AS payments
FROM user_payments
WHERE user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id
