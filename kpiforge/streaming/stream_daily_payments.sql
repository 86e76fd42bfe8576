-- Trial rows, paid rows and cash-in per payment day over all payments.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(payment_date AS DATE) AS day, count(*) FILTER (WHERE is_trial = 1) AS trials,
       count(*) FILTER (WHERE is_trial = 0) AS paid, 299 * count(*) FILTER (WHERE is_trial = 0) AS cash_in
FROM user_payments GROUP BY 1
