-- Distinct payment rows.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT DISTINCT user_payment_id, user_id, partner_id, payment_date, is_trial FROM user_payments
