-- Distinct review rows with their number of exact copies.
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
       reviewTime, loaded_at, count(*)::BIGINT AS n_copies
FROM user_reviews
GROUP BY ALL
