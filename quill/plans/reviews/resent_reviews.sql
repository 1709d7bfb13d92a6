-- Reviews delivered in more than one version per (reviewerID, asin).
WITH d AS (SELECT DISTINCT * FROM user_reviews)
SELECT reviewerID, asin, count(*)::BIGINT AS n_versions, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT CASE WHEN overall IS NULL OR isnan(overall) THEN -1 ELSE overall END) > 1 AS rating_changed,
       count(DISTINCT coalesce(reviewText, '')) > 1 AS text_changed
FROM d GROUP BY reviewerID, asin HAVING count(*) > 1
