-- Mean rating of also-viewed products per product record.
WITH stats AS (
  SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS meanRating
  FROM user_reviews GROUP BY asin
), pr AS (
  SELECT k.asin, s.meanRating FROM (SELECT DISTINCT asin FROM product_meta) k JOIN stats s ON k.asin = s.asin
  WHERE s.meanRating IS NOT NULL
), rows AS (
  SELECT row_number() OVER () AS rid, asin, related['also_viewed'] AS l FROM product_meta
), edges AS (
  SELECT rid, unnest(l) AS v FROM rows
), per_row AS (
  SELECT e.rid, avg(pr.meanRating) AS m, count(pr.meanRating) AS n FROM edges e LEFT JOIN pr ON e.v = pr.asin GROUP BY e.rid
)
SELECT r.asin, p.m::DOUBLE AS meanRatingAlsoViewed,
       (CASE WHEN r.l IS NULL THEN NULL ELSE coalesce(p.n, 0) END)::INTEGER AS n_rated_neighbours
FROM rows r LEFT JOIN per_row p ON r.rid = p.rid
