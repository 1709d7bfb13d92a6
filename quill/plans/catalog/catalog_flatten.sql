-- Top category, first sales-rank entry (stored order) per product record.
SELECT asin,
       nullif(categories[1][1], '') AS category,
       map_keys(salesRank)[1] AS bestSalesCategory,
       map_values(salesRank)[1]::INTEGER AS bestSalesRank
FROM product_meta
