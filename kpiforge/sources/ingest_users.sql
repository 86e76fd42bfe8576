-- Sign-ups with a sign-up time and their cohort month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT user_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS cohort
FROM users WHERE created_at IS NOT NULL
