-- Per day over all payments: rows by flag, distinct users, cash-in.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(payment_date AS DATE) AS day,
       count(*) FILTER (WHERE is_trial = 1) AS trials,
       count(*) FILTER (WHERE is_trial = 0) AS paid,
       count(*) FILTER (WHERE is_trial IS NULL OR is_trial NOT IN (0, 1)) AS unflagged,
       count(DISTINCT user_id) FILTER (WHERE is_trial = 1) AS trial_users,
       count(DISTINCT user_id) AS payers,
       299 * count(*) FILTER (WHERE is_trial = 0) AS cash_in
FROM user_payments GROUP BY 1
