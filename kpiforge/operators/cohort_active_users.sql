-- Distinct payers per sign-up cohort and payment month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort,
       CAST(date_trunc('month', p.payment_date) AS DATE) AS payment_month, count(DISTINCT p.user_id) AS users
FROM user_payments p JOIN users u ON p.user_id = u.user_id
WHERE u.created_at IS NOT NULL
GROUP BY 1, 2
