-- Lower-cased titles split at every single space.
SELECT asin, string_split(lower(title), ' ') AS tokens FROM product_meta WHERE title IS NOT NULL
