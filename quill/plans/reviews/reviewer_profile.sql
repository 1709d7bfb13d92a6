-- Per reviewer: rows, mean rating, first year and vote totals.
WITH v AS (
  SELECT reviewerID,
    CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r,
    CASE WHEN regexp_matches(reviewTime, '[0-9]{4}\z') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 1) AS BIGINT) END AS hv,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS tv
  FROM user_reviews
)
SELECT reviewerID, count(*)::BIGINT AS number_products_rated, avg(r)::DOUBLE AS avg_ratings,
       min(yr)::INTEGER AS reviewing_since,
       coalesce(sum(CASE WHEN tv IS NOT NULL THEN hv END), 0)::BIGINT AS helpful_votes,
       coalesce(sum(CASE WHEN hv IS NOT NULL THEN tv END), 0)::BIGINT AS total_votes
FROM v GROUP BY reviewerID
