-- Count, mean, deviation, extremes and exact quartiles per numeric attribute.
  SELECT 'vantage3_score' AS column_name, count(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END) AS std, min(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(vantage3_score::DOUBLE) THEN NULL ELSE vantage3_score::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'annual_income' AS column_name, count(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END) AS std, min(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'all0000' AS column_name, count(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END) AS std, min(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(all0000::DOUBLE) THEN NULL ELSE all0000::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'bad' AS column_name, count(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END) AS std, min(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(bad::DOUBLE) THEN NULL ELSE bad::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'bad_balance' AS column_name, count(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END) AS std, min(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(bad_balance::DOUBLE) THEN NULL ELSE bad_balance::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'trades_open' AS column_name, count(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END) AS std, min(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(trades_open::DOUBLE) THEN NULL ELSE trades_open::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'revolving_util' AS column_name, count(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END) AS std, min(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(revolving_util::DOUBLE) THEN NULL ELSE revolving_util::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'inquiries_6m' AS column_name, count(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END) AS std, min(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(inquiries_6m::DOUBLE) THEN NULL ELSE inquiries_6m::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'months_since_delinq' AS column_name, count(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END) AS std, min(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(months_since_delinq::DOUBLE) THEN NULL ELSE months_since_delinq::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'debt_to_income' AS column_name, count(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END) AS std, min(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(debt_to_income::DOUBLE) THEN NULL ELSE debt_to_income::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'loan_amount' AS column_name, count(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END) AS std, min(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(loan_amount::DOUBLE) THEN NULL ELSE loan_amount::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'term_months' AS column_name, count(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END) AS std, min(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(term_months::DOUBLE) THEN NULL ELSE term_months::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'apr' AS column_name, count(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END) AS std, min(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(apr::DOUBLE) THEN NULL ELSE apr::DOUBLE END) AS max
  FROM credit_snapshots
UNION ALL
  SELECT 'months_on_book' AS column_name, count(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END)::BIGINT AS count, avg(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END) AS mean,
         stddev_samp(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END) AS std, min(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END, 0.25) AS q25,
         quantile_cont(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END, 0.5) AS q50, quantile_cont(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END, 0.75) AS q75, max(CASE WHEN isnan(months_on_book::DOUBLE) THEN NULL ELSE months_on_book::DOUBLE END) AS max
  FROM credit_snapshots
