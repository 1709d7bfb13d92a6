-- Review asins with no exactly matching catalogue asin.
SELECT asin, count(*)::BIGINT AS n_reviews, count(DISTINCT reviewerID)::BIGINT AS n_reviewers
FROM user_reviews r
WHERE NOT EXISTS (SELECT 1 FROM product_meta p WHERE p.asin = r.asin)
GROUP BY asin
