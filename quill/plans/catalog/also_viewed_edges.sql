-- Also-viewed edge list with each neighbour's mean non-missing price.
WITH p AS (
  SELECT asin, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price_mean
  FROM product_meta GROUP BY asin
), e AS (
  SELECT asin, unnest(range(len(related['also_viewed']))) AS position,
         unnest(related['also_viewed']) AS viewed_asin
  FROM product_meta
)
SELECT e.asin, e.position::INTEGER AS position, e.viewed_asin,
       (p.asin IS NOT NULL) AS found, p.price_mean::DOUBLE AS viewed_price
FROM e LEFT JOIN p ON e.viewed_asin = p.asin
