-- Plays after 2024-09-16 with play day and minutes.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT user_id, title_id, play_start, play_end, CAST(play_start AS DATE) AS play_day,
       CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
FROM user_activity WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'
