-- Data-quality counts of the plays.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT * FROM (VALUES
  ('null_play_end', (SELECT count(*) FROM user_activity WHERE play_end IS NULL)),
  ('end_before_start', (SELECT count(*) FROM user_activity WHERE play_end < play_start)),
  ('over_12h', (SELECT count(*) FROM user_activity WHERE date_diff('microsecond', play_start, play_end) > 43200000000)),
  ('null_title_id', (SELECT count(*) FROM user_activity WHERE title_id IS NULL)),
  ('unknown_title', (SELECT count(*) FROM user_activity WHERE title_id IS NOT NULL
                     AND title_id NOT IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL))),
  ('unknown_user', (SELECT count(*) FROM user_activity
                    WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))),
  ('repeated_row', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_activity)) FROM user_activity))
) AS t("check", bad_rows)
