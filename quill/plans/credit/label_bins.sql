-- Equal-width histogram bins of the label (11 edges), bin = edges at or below the value.
WITH r AS (
  SELECT bad FROM credit_snapshots
  WHERE all0000 IS NOT NULL AND NOT isnan(all0000) AND bad IS NOT NULL AND NOT isnan(bad) AND bad <> -1
), mm AS (
  SELECT CASE WHEN min(bad) = max(bad) THEN min(bad) - 0.5 ELSE min(bad) END AS lo,
         CASE WHEN min(bad) = max(bad) THEN max(bad) + 0.5 ELSE max(bad) END AS hi FROM r
), edges AS (
  SELECT i, CASE WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS e FROM mm, range(11) t(i)
), binned AS (
  SELECT (SELECT count(*) FROM edges WHERE e <= r.bad) AS bin FROM r
)
SELECT (i + 1)::INTEGER AS bin, e::DOUBLE AS lower_edge,
       (SELECT count(*) FROM binned WHERE binned.bin = i + 1)::BIGINT AS n_rows
FROM edges
