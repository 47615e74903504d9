-- load_small_loans: reference result stated in DuckDB SQL over the raw tables.
WITH small AS (
  SELECT CASE WHEN regexp_full_match(trim(LoanAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanAmount) AS DOUBLE) END AS LoanAmount, City, State, Zip, BusinessType, NonProfit,
    CASE WHEN regexp_full_match(trim(JobsRetained), '[+-]?[0-9]+') THEN TRY_CAST(trim(JobsRetained) AS INTEGER) END AS JobsRetained, DateApproved, Lender
  FROM small_loans
)
SELECT * FROM small
