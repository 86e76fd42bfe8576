-- Distinct catalogue entries with a positive running time.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT DISTINCT title_id, duration FROM titles WHERE duration IS NOT NULL AND duration > 0
