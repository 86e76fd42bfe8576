-- Row counts of the five source tables.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count
UNION ALL SELECT 'user_payments', (SELECT count(*) FROM user_payments)
UNION ALL SELECT 'partner_commission', (SELECT count(*) FROM partner_commission)
UNION ALL SELECT 'user_activity', (SELECT count(*) FROM user_activity)
UNION ALL SELECT 'titles', (SELECT count(*) FROM titles)
