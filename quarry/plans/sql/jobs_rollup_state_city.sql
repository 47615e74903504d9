-- jobs_rollup_state_city: reference result stated in DuckDB SQL over the raw tables.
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
SELECT CAST(0 AS INTEGER) AS level, state, City AS city, CAST(count(*) AS BIGINT) AS loans, CAST(sum(JobsRetained) AS BIGINT) AS jobs
FROM nat GROUP BY state, City
UNION ALL SELECT 1, state, NULL, CAST(count(*) AS BIGINT), CAST(sum(JobsRetained) AS BIGINT) FROM nat GROUP BY state
UNION ALL SELECT 2, NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(JobsRetained) AS BIGINT) FROM nat
