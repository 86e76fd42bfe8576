-- Pairs and mean commission per day of the trailing month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(p.payment_date AS DATE) AS day, count(*) AS trials, round_even((avg(c.commission)) * 100, 0) / 100 AS cac
FROM user_payments p JOIN partner_commission c ON p.partner_id = c.partner_id
WHERE p.is_trial = 1 AND CAST(p.payment_date AS DATE) BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
GROUP BY 1
