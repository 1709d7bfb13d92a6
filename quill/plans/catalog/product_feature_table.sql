-- Wide catalogue feature table per product record.
WITH stats AS (
  SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS meanRating,
         count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS countRating
  FROM user_reviews GROUP BY asin
), p AS (
  SELECT asin, sum(CASE WHEN isnan(price) THEN NULL ELSE price END) AS s,
         count(CASE WHEN isnan(price) THEN NULL ELSE price END) AS n
  FROM product_meta GROUP BY asin
), fill AS (
  SELECT avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean_p FROM product_meta
), rows AS (
  SELECT row_number() OVER () AS rid, * FROM product_meta
), edges AS (
  SELECT rid, unnest(related['also_viewed']) AS v FROM rows
), per_row AS (
  SELECT e.rid, sum(p.s) / sum(p.n) AS m FROM edges e LEFT JOIN p ON e.v = p.asin GROUP BY e.rid
)
SELECT r.asin, st.meanRating::DOUBLE AS meanRating, nullif(st.countRating, 0)::BIGINT AS countRating,
       nullif(r.categories[1][1], '') AS category,
       map_keys(r.salesRank)[1] AS bestSalesCategory,
       map_values(r.salesRank)[1]::INTEGER AS bestSalesRank,
       pr.m::DOUBLE AS meanPriceAlsoViewed,
       len(r.related['also_viewed'])::INTEGER AS countAlsoViewed,
       coalesce(CASE WHEN isnan(r.price) THEN NULL ELSE r.price END, fill.mean_p)::DOUBLE AS meanImputedPrice
FROM rows r LEFT JOIN per_row pr ON r.rid = pr.rid LEFT JOIN stats st ON r.asin = st.asin, fill
