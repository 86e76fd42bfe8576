-- Anchor days of every run date the payments span.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH b AS (SELECT min(CAST(payment_date AS DATE)) AS lo, max(CAST(payment_date AS DATE)) AS hi FROM user_payments),
d AS (SELECT CAST(unnest(generate_series(lo + 1, hi + 1, INTERVAL 1 DAY)) AS DATE) AS as_of FROM b)
SELECT as_of, CAST(as_of - INTERVAL 1 DAY AS DATE) AS d0,
       CAST(as_of - INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d1,
       CAST(as_of - INTERVAL 2 MONTH - INTERVAL 1 DAY AS DATE) AS d2
FROM d
