-- Best sales rank distribution per best sales category.
WITH f AS (
  SELECT map_keys(salesRank)[1] AS bestSalesCategory, map_values(salesRank)[1]::INTEGER AS r FROM product_meta
)
SELECT bestSalesCategory, count(*)::BIGINT AS n_rows, min(r)::INTEGER AS min_rank,
       avg(r)::DOUBLE AS mean_rank, max(r)::INTEGER AS max_rank
FROM f GROUP BY bestSalesCategory
