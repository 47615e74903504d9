-- quarantine_bad_loan_rows: reference result stated in DuckDB SQL over the raw tables.
WITH c AS (
  SELECT 'small' AS feed, LoanAmount AS amount_text, City, State, Zip, BusinessType, NonProfit, JobsRetained, DateApproved, Lender,
    CASE WHEN regexp_full_match(trim(LoanAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanAmount) AS DOUBLE) END AS amount FROM small_loans
  UNION ALL
  SELECT 'large', LoanRange, City, State, Zip, BusinessType, NonProfit, JobsRetained, DateApproved, Lender,
    CASE
      WHEN regexp_full_match(LoanRange, '[a-z] \$5-10 million') THEN 7500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$2-5 million') THEN 3500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$1-2 million') THEN 1500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$350,000-1 million') THEN 675000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$150,000-350,000') THEN 250000.0
      ELSE CASE WHEN regexp_full_match(trim(LoanRange), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanRange) AS DOUBLE) END
    END FROM large_loans WHERE State = 'TX'),
r AS (SELECT *, list_filter([
    CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'amount' END,
    CASE WHEN JobsRetained IS NOT NULL AND (CASE WHEN regexp_full_match(trim(JobsRetained), '[+-]?[0-9]+') THEN TRY_CAST(trim(JobsRetained) AS INTEGER) END) IS NULL THEN 'jobs' END,
    CASE WHEN DateApproved IS NOT NULL AND (COALESCE(
      CASE WHEN regexp_full_match(DateApproved, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DateApproved, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(DateApproved, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DateApproved, '%Y-%m-%d') AS DATE) END)) IS NULL THEN 'date' END,
    CASE WHEN City IS NULL OR State IS NULL OR Lender IS NULL THEN 'missing' END], lambda x: x IS NOT NULL) AS reasons FROM c)
SELECT feed, amount_text, City, State, Zip, BusinessType, NonProfit, JobsRetained, DateApproved, Lender, reasons
FROM r WHERE len(reasons) > 0
