WITH trials AS (
  SELECT user_id, min(payment_date) AS trial FROM user_payments WHERE is_trial = 1 AND user_id IS NOT NULL GROUP BY 1
  HAVING min(payment_date) >= DATE '2024-01-01' AND min(payment_date)::DATE + 40 < DATE '2024-10-18'
), per_user AS (
  SELECT t.user_id,
         (SELECT count(DISTINCT a.play_start::DATE) FROM user_activity a WHERE a.user_id = t.user_id
            AND a.play_start::DATE BETWEEN t.trial::DATE AND t.trial::DATE + 6)::INT AS days_watched,
         EXISTS (SELECT 1 FROM user_payments p WHERE p.user_id = t.user_id AND p.is_trial = 0
            AND p.payment_date > t.trial AND p.payment_date <= t.trial + INTERVAL 960 HOUR) AS paid
  FROM trials t
)
SELECT days_watched, count(*) AS trials, count(*) FILTER (paid) AS converted,
       count(*) FILTER (paid)::DOUBLE / count(*) AS conversion
FROM per_user GROUP BY 1
