-- Plays, distinct titles and closed minutes per user and month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT user_id, CAST(date_trunc('month', play_start) AS DATE) AS month, count(*) AS plays,
       count(DISTINCT title_id) AS titles,
       sum(CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000) AS minutes
FROM user_activity GROUP BY 1, 2
