-- Users rows per sign-up month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort, count(*) AS size
FROM users WHERE created_at IS NOT NULL GROUP BY 1
