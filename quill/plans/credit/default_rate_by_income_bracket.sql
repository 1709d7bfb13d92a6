-- Default rate per right-closed income bracket, labels as stored.
WITH v AS (
  SELECT CASE WHEN annual_income IS NULL OR isnan(annual_income) THEN NULL
              WHEN annual_income <= 10000 THEN '0-10k' WHEN annual_income <= 30000 THEN '11k-30k'
              WHEN annual_income <= 60000 THEN '31k-60k' WHEN annual_income <= 100000 THEN '61k-100k'
              WHEN annual_income <= 200000 THEN '101k-200k' WHEN annual_income <= 300000 THEN '201k-300k'
              WHEN annual_income <= 1000000 THEN '301k-1M' ELSE '1.1M+' END AS income_bracket,
         CASE WHEN isnan(bad) THEN NULL ELSE bad END AS b
  FROM credit_snapshots
)
SELECT income_bracket, count(*)::BIGINT AS n_snapshots,
       count(*) FILTER (WHERE b IN (0, 1))::BIGINT AS n_assessed,
       count(*) FILTER (WHERE b = 1)::BIGINT AS n_bad,
       (count(*) FILTER (WHERE b = 1) / nullif(count(*) FILTER (WHERE b IN (0, 1)), 0))::DOUBLE AS default_rate
FROM v GROUP BY income_bracket
