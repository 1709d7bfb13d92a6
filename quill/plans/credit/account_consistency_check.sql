-- Accounts whose income or home ownership differs between snapshots.
WITH g AS (
  SELECT account_id, count(*) AS n_snapshots,
         count(DISTINCT coalesce(CAST(CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS VARCHAR), '<missing>')) AS n_incomes,
         count(DISTINCT coalesce(home_ownership, '<missing>')) AS n_home_ownership
  FROM credit_snapshots GROUP BY account_id
)
SELECT account_id, n_snapshots::BIGINT AS n_snapshots, n_incomes::BIGINT AS n_incomes,
       n_home_ownership::BIGINT AS n_home_ownership
FROM g WHERE n_incomes > 1 OR n_home_ownership > 1
