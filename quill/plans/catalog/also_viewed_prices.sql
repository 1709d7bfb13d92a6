-- Mean price over also-viewed entries (each occurrence, each priced catalogue row) and list length.
WITH p AS (
  SELECT asin, sum(CASE WHEN isnan(price) THEN NULL ELSE price END) AS s,
         count(CASE WHEN isnan(price) THEN NULL ELSE price END) AS n
  FROM product_meta GROUP BY asin
), rows AS (
  SELECT row_number() OVER () AS rid, asin, related['also_viewed'] AS l FROM product_meta
), edges AS (
  SELECT rid, unnest(l) AS v FROM rows
), per_row AS (
  SELECT e.rid, sum(p.s) / sum(p.n) AS m FROM edges e LEFT JOIN p ON e.v = p.asin GROUP BY e.rid
)
SELECT r.asin, pr.m::DOUBLE AS meanPriceAlsoViewed, len(r.l)::INTEGER AS countAlsoViewed
FROM rows r LEFT JOIN per_row pr ON r.rid = pr.rid
