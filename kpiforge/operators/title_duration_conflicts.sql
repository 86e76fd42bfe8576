-- Titles with two or more distinct running times.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT title_id, count(DISTINCT duration) AS durations, min(duration) AS min_duration,
       max(duration) AS max_duration, count(*) AS rows
FROM titles WHERE title_id IS NOT NULL GROUP BY title_id HAVING count(DISTINCT duration) >= 2
