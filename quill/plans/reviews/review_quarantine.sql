-- Rejected review rows with the first rule each breaks.
WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 1) AS BIGINT) END AS hv,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS tv,
    CASE WHEN regexp_matches(reviewTime, '[0-9]{4}\z') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS yr,
    CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
  FROM user_reviews
), c AS (
  SELECT *, CASE WHEN hv IS NULL OR tv IS NULL THEN 'bad_helpful'
                 WHEN hv > tv THEN 'helpful_over_total'
                 WHEN yr IS NULL THEN 'bad_review_time'
                 WHEN r IS NOT NULL AND r NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating' END AS reason
  FROM v
)
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
       reviewTime, loaded_at, reason
FROM c WHERE reason IS NOT NULL
