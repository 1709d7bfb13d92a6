-- Winning delivery per (reviewerID, asin).
WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS tv
  FROM user_reviews
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY reviewerID, asin
    ORDER BY loaded_at DESC, tv DESC NULLS LAST, reviewerName DESC NULLS LAST, helpful DESC NULLS LAST,
             reviewText DESC NULLS LAST, overall DESC NULLS LAST, summary DESC NULLS LAST,
             unixReviewTime DESC NULLS LAST, reviewTime DESC NULLS LAST) AS rn
  FROM v
)
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
       reviewTime, loaded_at
FROM ranked WHERE rn = 1
