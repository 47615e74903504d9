-- avg_loan_by_lender_city: reference result stated in DuckDB SQL over the raw tables.
SELECT Lender, City, avg(CASE WHEN regexp_full_match(trim(LoanAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanAmount) AS DOUBLE) END) AS Average_Loan_Amount
FROM small_loans GROUP BY Lender, City
