-- Default rate per recorded state code.
WITH v AS (SELECT state_code, CASE WHEN isnan(bad) THEN NULL ELSE bad END AS b FROM credit_snapshots)
SELECT state_code, count(*)::BIGINT AS n_snapshots,
       count(*) FILTER (WHERE b IN (0, 1))::BIGINT AS n_assessed,
       count(*) FILTER (WHERE b = 1)::BIGINT AS n_bad,
       (count(*) FILTER (WHERE b = 1) / nullif(count(*) FILTER (WHERE b IN (0, 1)), 0))::DOUBLE AS default_rate
FROM v GROUP BY state_code
