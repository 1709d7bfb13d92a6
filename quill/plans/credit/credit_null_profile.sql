-- Missing values per credit column.
  SELECT 'snapshot_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE snapshot_id IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE snapshot_id IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'account_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE account_id IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE account_id IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'acquisition_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE acquisition_type IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE acquisition_type IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'snapshot_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE snapshot_type IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE snapshot_type IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'channel' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE channel IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE channel IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'state_code' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE state_code IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE state_code IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'vantage3_score' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE vantage3_score IS NULL OR isnan(vantage3_score))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE vantage3_score IS NULL OR isnan(vantage3_score)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'annual_income' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'all0000' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE all0000 IS NULL OR isnan(all0000))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE all0000 IS NULL OR isnan(all0000)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'bad' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE bad IS NULL OR isnan(bad))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE bad IS NULL OR isnan(bad)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'bad_balance' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE bad_balance IS NULL OR isnan(bad_balance))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE bad_balance IS NULL OR isnan(bad_balance)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'trades_open' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE trades_open IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE trades_open IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'revolving_util' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE revolving_util IS NULL OR isnan(revolving_util))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE revolving_util IS NULL OR isnan(revolving_util)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'inquiries_6m' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE inquiries_6m IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE inquiries_6m IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'months_since_delinq' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE months_since_delinq IS NULL OR isnan(months_since_delinq))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE months_since_delinq IS NULL OR isnan(months_since_delinq)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'debt_to_income' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE debt_to_income IS NULL OR isnan(debt_to_income))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE debt_to_income IS NULL OR isnan(debt_to_income)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'loan_amount' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE loan_amount IS NULL OR isnan(loan_amount))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE loan_amount IS NULL OR isnan(loan_amount)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'term_months' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE term_months IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE term_months IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'apr' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE apr IS NULL OR isnan(apr))::BIGINT AS n_missing,
         (count(*) FILTER (WHERE apr IS NULL OR isnan(apr)) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'employment_length' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE employment_length IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE employment_length IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'home_ownership' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE home_ownership IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE home_ownership IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
UNION ALL
  SELECT 'months_on_book' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE months_on_book IS NULL)::BIGINT AS n_missing,
         (count(*) FILTER (WHERE months_on_book IS NULL) / count(*))::DOUBLE AS missing_share FROM credit_snapshots
