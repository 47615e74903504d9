-- large_loan_duplicate_rows: reference result stated in DuckDB SQL over the raw tables.
SELECT LoanRange, BusinessName, Address, City, State, Zip, NAICSCode, BusinessType, NonProfit, JobsRetained, DateApproved, Lender, CAST(count(*) AS BIGINT) AS copies FROM large_loans GROUP BY LoanRange, BusinessName, Address, City, State, Zip, NAICSCode, BusinessType, NonProfit, JobsRetained, DateApproved, Lender HAVING count(*) >= 2
