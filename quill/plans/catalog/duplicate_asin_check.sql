-- Catalogue keys with more than one record.
SELECT asin, count(*)::BIGINT AS n_rows,
       count(DISTINCT CASE WHEN isnan(price) THEN NULL ELSE price END)::BIGINT AS n_prices
FROM product_meta GROUP BY asin HAVING count(*) > 1
