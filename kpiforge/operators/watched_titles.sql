-- Distinct catalogue entries of titles played after 2024-09-16.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT DISTINCT title_id, duration FROM titles
WHERE title_id IN (SELECT title_id FROM user_activity WHERE play_start > TIMESTAMP '2024-09-16 00:00:00' AND title_id IS NOT NULL)
