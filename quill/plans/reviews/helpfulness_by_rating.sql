-- Helpful-vote share per star rating (NULL and NaN ratings together).
WITH v AS (
  SELECT CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 1) AS BIGINT) END AS hv,
    CASE WHEN regexp_full_match(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]')
         THEN TRY_CAST(regexp_extract(helpful, '\[ *([0-9]+) *, *([0-9]+) *\]', 2) AS BIGINT) END AS tv
  FROM user_reviews
), g AS (
  SELECT overall, count(*) AS n_reviews,
         count(*) FILTER (WHERE hv IS NOT NULL AND tv > 0) AS n_voted,
         coalesce(sum(CASE WHEN tv IS NOT NULL THEN hv END), 0) AS helpful_votes,
         coalesce(sum(CASE WHEN hv IS NOT NULL THEN tv END), 0) AS total_votes
  FROM v GROUP BY overall
)
SELECT overall, n_reviews::BIGINT AS n_reviews, n_voted::BIGINT AS n_voted,
       helpful_votes::BIGINT AS helpful_votes, total_votes::BIGINT AS total_votes,
       CASE WHEN total_votes > 0 THEN helpful_votes / total_votes END::DOUBLE AS helpful_share
FROM g
