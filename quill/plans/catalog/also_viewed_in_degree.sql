-- In-degree of every also-viewed entry value.
WITH e AS (
  SELECT asin, unnest(related['also_viewed']) AS viewed_asin FROM product_meta
), d AS (
  SELECT viewed_asin, count(*) AS n_edges, count(DISTINCT asin) AS n_sources FROM e GROUP BY viewed_asin
)
SELECT d.viewed_asin, d.n_edges::BIGINT AS n_edges, d.n_sources::BIGINT AS n_sources,
       EXISTS (SELECT 1 FROM product_meta p WHERE p.asin = d.viewed_asin) AS found
FROM d
