-- Exact ROC area of the negated score (ties half) against default.
WITH r AS (
  SELECT -vantage3_score AS risk, bad FROM credit_snapshots
  WHERE vantage3_score IS NOT NULL AND NOT isnan(vantage3_score) AND bad IN (0, 1) AND NOT isnan(bad)
), g AS (
  SELECT risk, count(*) FILTER (WHERE bad = 1) AS pos, count(*) FILTER (WHERE bad = 0) AS neg FROM r GROUP BY risk
), c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY risk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g
)
SELECT (SELECT count(*) FILTER (WHERE bad = 1) FROM r)::BIGINT AS n_pos,
       (SELECT count(*) FILTER (WHERE bad = 0) FROM r)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END::DOUBLE AS auc
FROM c
