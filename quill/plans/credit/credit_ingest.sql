-- Snapshots with NaN as NULL and a valid label (NULL, 0, 1 or -1).
SELECT snapshot_id, account_id, acquisition_type, snapshot_type, channel, state_code,
  CASE WHEN isnan(vantage3_score) THEN NULL ELSE vantage3_score END AS vantage3_score,
  CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income,
  CASE WHEN isnan(all0000) THEN NULL ELSE all0000 END AS all0000,
  CASE WHEN isnan(bad) THEN NULL ELSE bad END AS bad,
  CASE WHEN isnan(bad_balance) THEN NULL ELSE bad_balance END AS bad_balance,
  trades_open,
  CASE WHEN isnan(revolving_util) THEN NULL ELSE revolving_util END AS revolving_util,
  inquiries_6m,
  CASE WHEN isnan(months_since_delinq) THEN NULL ELSE months_since_delinq END AS months_since_delinq,
  CASE WHEN isnan(debt_to_income) THEN NULL ELSE debt_to_income END AS debt_to_income,
  CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
  term_months,
  CASE WHEN isnan(apr) THEN NULL ELSE apr END AS apr,
  employment_length, home_ownership, months_on_book
FROM credit_snapshots
WHERE bad IS NULL OR isnan(bad) OR bad IN (0, 1, -1)
