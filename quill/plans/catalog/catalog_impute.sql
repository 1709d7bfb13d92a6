-- Mean / lower-median price fills and 'unknown' title fill, originals kept.
WITH s AS (
  SELECT avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean_p,
         quantile_disc(CASE WHEN isnan(price) THEN NULL ELSE price END, 0.5) AS median_p
  FROM product_meta
)
SELECT asin, title, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, s.mean_p)::DOUBLE AS meanImputedPrice,
       coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, s.median_p)::DOUBLE AS medianImputedPrice,
       coalesce(title, 'unknown') AS unknownImputedTitle
FROM product_meta, s
