-- Review count and mean rating per product and review year.
WITH v AS (
  SELECT asin, CASE WHEN regexp_matches(reviewTime, '[0-9]{4}\z') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS yr,
         CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
  FROM user_reviews
)
SELECT asin, yr AS review_year, count(*)::BIGINT AS n_reviews, count(r)::BIGINT AS n_rated, avg(r)::DOUBLE AS mean_rating
FROM v GROUP BY asin, yr
