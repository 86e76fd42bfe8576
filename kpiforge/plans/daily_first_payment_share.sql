-- Registered payers per day and those paying for the first time.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH j AS (
  SELECT p.user_id, CAST(p.payment_date AS DATE) AS day
  FROM user_payments p WHERE p.user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)),
f AS (SELECT user_id, min(day) AS fd FROM j GROUP BY user_id),
d AS (SELECT day, count(DISTINCT user_id) AS payers FROM j WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17' GROUP BY day),
n AS (SELECT fd AS day, count(*) AS new_payers FROM f GROUP BY fd)
SELECT d.day, coalesce(n.new_payers, 0) AS new_payers, d.payers,
       round_even((100 * CAST(coalesce(n.new_payers, 0) AS DOUBLE) / d.payers) * 100, 0) / 100 AS share
FROM d LEFT JOIN n ON d.day = n.day
