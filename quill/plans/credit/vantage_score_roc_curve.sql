-- ROC points of the negated score from (0, 0), points on straight lines between two other scores dropped.
WITH r AS (
  SELECT -vantage3_score AS risk, bad FROM credit_snapshots
  WHERE vantage3_score IS NOT NULL AND NOT isnan(vantage3_score) AND bad IN (0, 1) AND NOT isnan(bad)
), g AS (
  SELECT risk, count(*) FILTER (WHERE bad = 1) AS pos, count(*) FILTER (WHERE bad = 0) AS neg FROM r GROUP BY risk
), seq AS (
  SELECT 0 AS idx, NULL::DOUBLE AS threshold, 0 AS fp, 0 AS tp, NULL::BIGINT AS pos, NULL::BIGINT AS neg
  UNION ALL
  SELECT row_number() OVER (ORDER BY risk DESC), risk, sum(neg) OVER (ORDER BY risk DESC), sum(pos) OVER (ORDER BY risk DESC), pos, neg FROM g
), marked AS (
  SELECT *, lead(pos) OVER (ORDER BY idx) AS next_pos, lead(neg) OVER (ORDER BY idx) AS next_neg FROM seq
), kept AS (
  SELECT * FROM marked WHERE idx <= 1 OR next_pos IS NULL OR NOT (next_pos = pos AND next_neg = neg)
), tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g)
SELECT (row_number() OVER (ORDER BY idx) - 1)::INTEGER AS point, threshold::DOUBLE AS threshold,
       CASE WHEN tot.n > 0 THEN fp / tot.n END::DOUBLE AS fpr, CASE WHEN tot.p > 0 THEN tp / tot.p END::DOUBLE AS tpr
FROM kept, tot
