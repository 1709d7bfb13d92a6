-- Late deliveries (more than 30 days after the review day) per load month.
WITH v AS (
  SELECT date_trunc('month', loaded_at)::DATE AS load_month,
         epoch(loaded_at) - unixReviewTime AS lag
  FROM user_reviews
)
SELECT load_month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE lag > 30 * 86400)::BIGINT AS n_late,
       (max(lag) / 86400.0)::DOUBLE AS max_lag_days
FROM v GROUP BY load_month
