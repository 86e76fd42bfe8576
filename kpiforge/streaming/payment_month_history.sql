SELECT user_id, date_trunc('month', payment_date)::DATE AS payment_month, min(payment_date)::DATE AS first_day,
       count(*) FILTER (is_trial = 1) AS trials, count(*) FILTER (is_trial = 0) AS paid
FROM user_payments WHERE user_id IS NOT NULL GROUP BY ALL
