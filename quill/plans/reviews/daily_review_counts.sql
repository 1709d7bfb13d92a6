-- Reviews per review day; rows more than 30 days older than the latest review day
-- delivered strictly earlier are dropped.
WITH r AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS d FROM user_reviews
), per_l AS (
  SELECT loaded_at, max(d) AS md FROM r GROUP BY loaded_at
), mb AS (
  SELECT loaded_at, max(md) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM per_l
), k AS (
  SELECT r.* FROM r JOIN mb USING (loaded_at)
  WHERE NOT coalesce(date_diff('day', r.d, mb.max_before) > 30, false)
)
SELECT d AS review_date, count(*)::BIGINT AS n_reviews,
       count(CASE WHEN isnan(overall) THEN NULL ELSE overall END)::BIGINT AS n_rated,
       avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END)::DOUBLE AS mean_rating
FROM k GROUP BY d
