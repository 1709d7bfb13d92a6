-- Zero-based code of each distinct state code in code-point order.
SELECT state_code, (dense_rank() OVER (ORDER BY state_code COLLATE "binary") - 1)::INTEGER AS code
FROM (SELECT DISTINCT state_code FROM credit_snapshots WHERE state_code IS NOT NULL)
