-- Eight statistics per reviewer-profile column, rounded half-to-even to two decimals.
WITH v AS (
  SELECT reviewerID,
    CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r,
    CASE WHEN regexp_matches(reviewTime, '[0-9]{4}\z') THEN CAST(right(reviewTime, 4) AS INTEGER) END AS yr,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 1) AS BIGINT) END AS hv,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS tv
  FROM user_reviews
), p AS (
  SELECT reviewerID, count(*)::DOUBLE AS number_products_rated, avg(r)::DOUBLE AS avg_ratings,
         min(yr)::DOUBLE AS reviewing_since,
         coalesce(sum(CASE WHEN tv IS NOT NULL THEN hv END), 0)::DOUBLE AS helpful_votes,
         coalesce(sum(CASE WHEN hv IS NOT NULL THEN tv END), 0)::DOUBLE AS total_votes
  FROM v GROUP BY reviewerID
), long AS (
  UNPIVOT p ON number_products_rated, avg_ratings, reviewing_since, helpful_votes, total_votes
  INTO NAME column_name VALUE x
), s AS (
  SELECT column_name, count(x)::DOUBLE AS "count", avg(x) AS "mean", stddev_samp(x) AS "std",
         min(x) AS "min", quantile_cont(x, 0.25) AS "25%", quantile_cont(x, 0.5) AS "50%",
         quantile_cont(x, 0.75) AS "75%", max(x) AS "max"
  FROM long GROUP BY column_name
)
SELECT column_name,
       unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
       round_even(unnest(["count", "mean", "std", "min", "25%", "50%", "75%", "max"])::DOUBLE, 2)::DOUBLE AS value
FROM s
