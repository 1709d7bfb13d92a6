-- Accepted review rows with typed votes, review day and year.
WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 1) AS BIGINT) END AS hv,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS tv,
    CASE WHEN regexp_matches(reviewTime, '[0-9]{4}\z') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS yr,
    CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r
  FROM user_reviews
)
SELECT reviewerID, asin, reviewerName, hv AS helpful_votes, tv AS total_votes, reviewText,
       r AS overall, summary,
       (DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS review_date,
       yr AS review_year, loaded_at
FROM v
WHERE hv IS NOT NULL AND tv IS NOT NULL AND hv <= tv AND yr IS NOT NULL
  AND (r IS NULL OR r IN (1, 2, 3, 4, 5))
