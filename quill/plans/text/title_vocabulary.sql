-- Title tokens seen at least 100 times.
SELECT token, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(string_split(lower(title), ' ')) AS token FROM product_meta WHERE title IS NOT NULL)
GROUP BY token HAVING count(*) >= 100
