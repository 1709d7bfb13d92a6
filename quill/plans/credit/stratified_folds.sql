-- Three folds per class in snapshot order.
WITH r AS (
  SELECT snapshot_id, bad FROM credit_snapshots
  WHERE all0000 IS NOT NULL AND NOT isnan(all0000) AND bad IS NOT NULL AND NOT isnan(bad) AND bad <> -1
), k AS (
  SELECT snapshot_id, bad, row_number() OVER (PARTITION BY bad ORDER BY snapshot_id) - 1 AS rk,
         count(*) OVER (PARTITION BY bad) AS nc
  FROM r
)
SELECT snapshot_id, bad, floor(3 * rk / nc)::INTEGER AS fold FROM k
