-- Payments the report can classify, with day and month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT user_payment_id, user_id, partner_id, payment_date, is_trial,
       CAST(payment_date AS DATE) AS payment_day, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month
FROM user_payments WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND is_trial IN (0, 1)
