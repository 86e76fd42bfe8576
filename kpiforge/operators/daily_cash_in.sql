-- 299 times paid rows per day of the trailing month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(payment_date AS DATE) AS day, 299 * count(*) AS cash_in
FROM user_payments WHERE is_trial = 0 AND CAST(payment_date AS DATE) BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
GROUP BY 1
