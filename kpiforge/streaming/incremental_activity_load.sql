-- Every play row as often as in the source.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT user_id, title_id, play_start, play_end FROM user_activity
