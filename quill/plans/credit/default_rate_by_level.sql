-- Default rate per level of each categorical attribute.
WITH v AS (
  SELECT 'acquisition_type' AS column_name, acquisition_type AS level, bad FROM credit_snapshots
  UNION ALL SELECT 'snapshot_type', snapshot_type, bad FROM credit_snapshots
  UNION ALL SELECT 'channel', channel, bad FROM credit_snapshots
  UNION ALL SELECT 'employment_length', employment_length, bad FROM credit_snapshots
  UNION ALL SELECT 'home_ownership', home_ownership, bad FROM credit_snapshots
), w AS (SELECT column_name, level, CASE WHEN isnan(bad) THEN NULL ELSE bad END AS b FROM v)
SELECT column_name, level, count(*)::BIGINT AS n_snapshots,
       count(*) FILTER (WHERE b IN (0, 1))::BIGINT AS n_assessed,
       count(*) FILTER (WHERE b = 1)::BIGINT AS n_bad,
       (count(*) FILTER (WHERE b = 1) / nullif(count(*) FILTER (WHERE b IN (0, 1)), 0))::DOUBLE AS default_rate
FROM w GROUP BY column_name, level
