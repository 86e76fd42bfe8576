-- Plays, distinct viewers and mean minutes per play day over all plays.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT CAST(play_start AS DATE) AS day, count(*) AS plays, count(DISTINCT user_id) AS viewers,
       avg(CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000) AS avg_minutes
FROM user_activity GROUP BY 1
