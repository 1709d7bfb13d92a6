-- One record per asin whose rows are all identical (NaN price as NULL).
WITH d AS (SELECT DISTINCT * FROM product_meta),
k AS (SELECT asin FROM d GROUP BY asin HAVING count(*) = 1)
SELECT asin, title, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, imUrl, related, salesRank,
       categories, brand, description
FROM d WHERE asin IN (SELECT asin FROM k)
