-- Summary record of the imputed catalogue.
WITH s AS (
  SELECT avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean_p,
         quantile_disc(CASE WHEN isnan(price) THEN NULL ELSE price END, 0.5) AS median_p
  FROM product_meta
), t AS (
  SELECT coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, s.mean_p) AS mi,
         coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, s.median_p) AS di,
         coalesce(title, 'unknown') AS ut
  FROM product_meta, s
)
SELECT count(*)::BIGINT AS count_total,
       avg(mi)::DOUBLE AS mean_meanImputedPrice, var_samp(mi)::DOUBLE AS variance_meanImputedPrice,
       count(*) FILTER (WHERE mi IS NULL)::BIGINT AS numNulls_meanImputedPrice,
       avg(di)::DOUBLE AS mean_medianImputedPrice, var_samp(di)::DOUBLE AS variance_medianImputedPrice,
       count(*) FILTER (WHERE di IS NULL)::BIGINT AS numNulls_medianImputedPrice,
       count(*) FILTER (WHERE ut = 'unknown')::BIGINT AS numUnknowns_unknownImputedTitle
FROM t
