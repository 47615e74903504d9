-- weekly_approvals_by_state: reference result stated in DuckDB SQL over the raw tables.
WITH nat AS (
  SELECT NULLIF(upper(trim(State)), '') AS state, City, Lender, LoanRange, CASE WHEN regexp_full_match(trim(JobsRetained), '[+-]?[0-9]+') THEN TRY_CAST(trim(JobsRetained) AS INTEGER) END AS JobsRetained,
    CASE
      WHEN regexp_full_match(LoanRange, '[a-z] \$5-10 million') THEN 7500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$2-5 million') THEN 3500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$1-2 million') THEN 1500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$350,000-1 million') THEN 675000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$150,000-350,000') THEN 250000.0
      ELSE CASE WHEN regexp_full_match(trim(LoanRange), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanRange) AS DOUBLE) END
    END AS LoanAmount, DateApproved
  FROM large_loans
)
, d AS (SELECT state, COALESCE(
      CASE WHEN regexp_full_match(DateApproved, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(DateApproved, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(DateApproved, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(DateApproved, '%Y-%m-%d') AS DATE) END) AS dt, JobsRetained FROM nat)
SELECT state, CAST(date_trunc('week', dt) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS loans,
  CAST(COALESCE(sum(JobsRetained), 0) AS BIGINT) AS jobs
FROM d WHERE dt IS NOT NULL GROUP BY 1, 2
