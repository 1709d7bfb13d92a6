-- Summary of the flattened catalogue.
WITH f AS (
  SELECT nullif(categories[1][1], '') AS category,
         map_keys(salesRank)[1] AS bestSalesCategory,
         map_values(salesRank)[1]::INTEGER AS bestSalesRank
  FROM product_meta
)
SELECT count(*)::BIGINT AS count_total,
       avg(bestSalesRank)::DOUBLE AS mean_bestSalesRank,
       var_samp(bestSalesRank)::DOUBLE AS variance_bestSalesRank,
       count(*) FILTER (WHERE category IS NULL)::BIGINT AS numNulls_category,
       count(DISTINCT category)::BIGINT AS countDistinct_category,
       count(*) FILTER (WHERE bestSalesCategory IS NULL)::BIGINT AS numNulls_bestSalesCategory,
       count(DISTINCT bestSalesCategory)::BIGINT AS countDistinct_bestSalesCategory
FROM f
