-- Records per missing / empty case of title, price and the nested columns.
WITH c AS (
  SELECT
    CASE WHEN title IS NULL THEN 'null' WHEN title = '' THEN 'empty' WHEN title = 'unknown' THEN 'unknown' ELSE 'other' END AS title_case,
    CASE WHEN price IS NULL OR isnan(price) THEN 'null' WHEN price = 0 THEN 'zero' WHEN price > 0 THEN 'positive' ELSE 'negative' END AS price_case,
    CASE WHEN categories IS NULL THEN 'null' WHEN len(categories) = 0 THEN 'empty'
         WHEN len(categories[1]) = 0 THEN 'empty_first_path'
         WHEN categories[1][1] IS NULL OR categories[1][1] = '' THEN 'empty_first_name' ELSE 'other' END AS categories_case,
    CASE WHEN salesRank IS NULL THEN 'null' WHEN cardinality(salesRank) = 0 THEN 'empty'
         WHEN cardinality(salesRank) = 1 THEN 'one_entry' ELSE 'several_entries' END AS salesrank_case,
    CASE WHEN related IS NULL THEN 'null' WHEN related['also_viewed'] IS NULL THEN 'no_also_viewed'
         WHEN len(related['also_viewed']) = 0 THEN 'empty_also_viewed' ELSE 'other' END AS related_case
  FROM product_meta
), cases(column_name, case_name) AS (
  VALUES ('title','null'),('title','empty'),('title','unknown'),('title','other'),
         ('price','null'),('price','zero'),('price','positive'),('price','negative'),
         ('categories','null'),('categories','empty'),('categories','empty_first_path'),
         ('categories','empty_first_name'),('categories','other'),
         ('salesRank','null'),('salesRank','empty'),('salesRank','one_entry'),('salesRank','several_entries'),
         ('related','null'),('related','no_also_viewed'),('related','empty_also_viewed'),('related','other')
), counted AS (
  SELECT 'title' AS column_name, title_case AS case_name, count(*) AS n FROM c GROUP BY 2
  UNION ALL SELECT 'price', price_case, count(*) FROM c GROUP BY 2
  UNION ALL SELECT 'categories', categories_case, count(*) FROM c GROUP BY 2
  UNION ALL SELECT 'salesRank', salesrank_case, count(*) FROM c GROUP BY 2
  UNION ALL SELECT 'related', related_case, count(*) FROM c GROUP BY 2
)
SELECT cases.column_name, cases.case_name, coalesce(counted.n, 0)::BIGINT AS row_count
FROM cases LEFT JOIN counted USING (column_name, case_name)
