-- Data-quality counts of the payments.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT * FROM (VALUES
  ('null_user_id', (SELECT count(*) FROM user_payments WHERE user_id IS NULL)),
  ('unknown_user', (SELECT count(*) FROM user_payments WHERE user_id IS NOT NULL
                    AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))),
  ('null_partner', (SELECT count(*) FROM user_payments WHERE partner_id IS NULL)),
  ('unknown_partner', (SELECT count(*) FROM user_payments WHERE partner_id IS NOT NULL
                       AND partner_id NOT IN (SELECT partner_id FROM partner_commission))),
  ('bad_is_trial', (SELECT count(*) FROM user_payments WHERE is_trial IS NULL OR is_trial NOT IN (0, 1))),
  ('future_date', (SELECT count(*) FROM user_payments WHERE payment_date >= TIMESTAMP '2024-10-18 00:00:00')),
  ('repeated_row', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_payments)) FROM user_payments)),
  ('repeated_id', (SELECT count(*) - count(DISTINCT user_payment_id) FROM user_payments))
) AS t("check", bad_rows)
