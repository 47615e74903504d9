-- duplicate_loan_rows: reference result stated in DuckDB SQL over the raw tables.
SELECT LoanAmount, City, State, Zip, NAICSCode, BusinessType, NonProfit, JobsRetained, DateApproved, Lender,
  CAST(count(*) AS BIGINT) AS copies
FROM small_loans
GROUP BY LoanAmount, City, State, Zip, NAICSCode, BusinessType, NonProfit, JobsRetained, DateApproved, Lender
HAVING count(*) >= 2
