-- Every current rating with the counts and means of strictly earlier days.
WITH votes AS (
  SELECT *, CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
                 THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS total
  FROM user_reviews
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reviewerID, asin ORDER BY loaded_at DESC, total DESC NULLS LAST,
    reviewerName DESC NULLS LAST, helpful DESC NULLS LAST, reviewText DESC NULLS LAST, overall DESC NULLS LAST,
    summary DESC NULLS LAST, unixReviewTime DESC NULLS LAST, reviewTime DESC NULLS LAST) AS place FROM votes
), rated AS (
  SELECT reviewerID, asin, unixReviewTime // 86400 AS day, overall, coalesce(length(reviewText), 0) AS text_length
  FROM ranked WHERE place = 1 AND overall IS NOT NULL AND NOT isnan(overall)
), prices AS (
  SELECT asin, avg(price) FILTER (WHERE NOT isnan(price)) AS price FROM product_meta GROUP BY asin
)
SELECT reviewerID, asin, year(DATE '1970-01-01' + day::INTEGER)::INTEGER AS review_year, price,
       count(*) OVER reviewer AS reviewer_earlier_reviews, avg(overall) OVER reviewer AS reviewer_earlier_mean,
       count(*) OVER product AS product_earlier_reviews, avg(overall) OVER product AS product_earlier_mean,
       text_length::INTEGER AS text_length, overall
FROM rated LEFT JOIN prices USING (asin)
WINDOW reviewer AS (PARTITION BY reviewerID ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       product AS (PARTITION BY asin ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
