-- band_counts_per_state: reference result stated in DuckDB SQL over the raw tables.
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
SELECT state,
  CAST(count(*) FILTER (WHERE regexp_full_match(LoanRange, '[a-z] \$5-10 million')) AS BIGINT) AS band_a,
  CAST(count(*) FILTER (WHERE regexp_full_match(LoanRange, '[a-z] \$2-5 million')) AS BIGINT) AS band_b,
  CAST(count(*) FILTER (WHERE regexp_full_match(LoanRange, '[a-z] \$1-2 million')) AS BIGINT) AS band_c,
  CAST(count(*) FILTER (WHERE regexp_full_match(LoanRange, '[a-z] \$350,000-1 million')) AS BIGINT) AS band_d,
  CAST(count(*) FILTER (WHERE regexp_full_match(LoanRange, '[a-z] \$150,000-350,000')) AS BIGINT) AS band_e,
  CAST(count(*) FILTER (WHERE LoanRange IS NULL OR NOT (regexp_full_match(LoanRange, '[a-z] \$5-10 million') OR regexp_full_match(LoanRange, '[a-z] \$2-5 million') OR regexp_full_match(LoanRange, '[a-z] \$1-2 million') OR regexp_full_match(LoanRange, '[a-z] \$350,000-1 million') OR regexp_full_match(LoanRange, '[a-z] \$150,000-350,000'))) AS BIGINT) AS other
FROM nat GROUP BY state
