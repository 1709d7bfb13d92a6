-- Price level per top-level category.
WITH f AS (
  SELECT nullif(categories[1][1], '') AS category, CASE WHEN isnan(price) THEN NULL ELSE price END AS p
  FROM product_meta
)
SELECT category, count(*)::BIGINT AS n_rows, count(p)::BIGINT AS n_priced,
       avg(p)::DOUBLE AS mean_price, median(p)::DOUBLE AS median_price,
       min(p)::DOUBLE AS min_price, max(p)::DOUBLE AS max_price
FROM f GROUP BY category
