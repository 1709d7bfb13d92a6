-- Category index by descending frequency (ties by value) and share of rows.
WITH c AS (
  SELECT nullif(categories[1][1], '') AS category FROM product_meta
), g AS (
  SELECT category, count(*) AS n_rows FROM c WHERE category IS NOT NULL GROUP BY category
)
SELECT category,
       (row_number() OVER (ORDER BY n_rows DESC, category COLLATE "binary") - 1)::INTEGER AS category_index,
       n_rows::BIGINT AS n_rows, (n_rows / sum(n_rows) OVER ())::DOUBLE AS mean
FROM g
