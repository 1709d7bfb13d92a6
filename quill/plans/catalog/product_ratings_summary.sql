-- Summary record of the product ratings table.
WITH stats AS (
  SELECT asin,
         avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS meanRating,
         count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS countRating
  FROM user_reviews GROUP BY asin
), t AS (
  SELECT k.asin, s.meanRating, nullif(s.countRating, 0) AS countRating
  FROM (SELECT DISTINCT asin FROM product_meta) k LEFT JOIN stats s ON k.asin = s.asin
)
SELECT count(*)::BIGINT AS count_total,
       avg(meanRating)::DOUBLE AS mean_meanRating, var_samp(meanRating)::DOUBLE AS variance_meanRating,
       count(*) FILTER (WHERE meanRating IS NULL)::BIGINT AS numNulls_meanRating,
       avg(countRating)::DOUBLE AS mean_countRating, var_samp(countRating)::DOUBLE AS variance_countRating,
       count(*) FILTER (WHERE countRating IS NULL)::BIGINT AS numNulls_countRating
FROM t
