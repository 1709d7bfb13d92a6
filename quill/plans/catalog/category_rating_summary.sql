-- Products, reviews and mean rating per top-level category.
WITH prod AS (
  SELECT asin, min(nullif(categories[1][1], '')) AS category FROM product_meta GROUP BY asin
), rv AS (
  SELECT asin, count(*) AS n, count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS n_r,
         sum(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS s_r
  FROM user_reviews GROUP BY asin
)
SELECT category, count(*)::BIGINT AS n_products, coalesce(sum(n), 0)::BIGINT AS n_reviews,
       coalesce(sum(n_r), 0)::BIGINT AS n_rated, (sum(s_r) / sum(n_r))::DOUBLE AS mean_rating
FROM prod LEFT JOIN rv USING (asin) GROUP BY category
