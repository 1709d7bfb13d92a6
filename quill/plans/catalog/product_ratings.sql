-- Mean rating and rating count per distinct catalogue asin; NULL for unrated products.
WITH stats AS (
  SELECT asin,
         avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS meanRating,
         count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS countRating
  FROM user_reviews GROUP BY asin
)
SELECT k.asin, s.meanRating::DOUBLE AS meanRating, nullif(s.countRating, 0)::BIGINT AS countRating
FROM (SELECT DISTINCT asin FROM product_meta) k LEFT JOIN stats s ON k.asin = s.asin
