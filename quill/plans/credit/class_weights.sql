-- Balanced weights n / (k * n_c) of the cleaned label.
WITH base AS (
  SELECT *, CASE WHEN isnan(bad) THEN NULL ELSE bad END AS b0,
         CASE WHEN isnan(bad_balance) THEN NULL ELSE bad_balance END AS bb0,
         CASE WHEN isnan(vantage3_score) THEN NULL ELSE vantage3_score END AS sc0
  FROM credit_snapshots
), m AS (SELECT median(b0) AS mb FROM base),
f1 AS (SELECT base.*, coalesce(b0, m.mb) AS bf FROM base, m),
s AS (SELECT avg(bb0) FILTER (WHERE bf = 1) AS mbal, avg(sc0) AS msc FROM f1),
clean AS (
  SELECT snapshot_id, account_id, acquisition_type, snapshot_type, channel, state_code,
         coalesce(sc0, s.msc)::DOUBLE AS vantage3_score, annual_income, bf::DOUBLE AS bad,
         coalesce(bb0, s.mbal)::DOUBLE AS bad_balance
  FROM f1, s WHERE bf IS DISTINCT FROM -1
)
, g AS (SELECT bad, count(*) AS n_rows FROM clean GROUP BY bad)
SELECT bad::DOUBLE AS bad, n_rows::BIGINT AS n_rows,
       ((SELECT count(*) FROM clean) / ((SELECT count(*) FROM g) * n_rows))::DOUBLE AS weight
FROM g
