-- small_loan_amount_histogram: reference result stated in DuckDB SQL over the raw tables.
WITH t AS (SELECT CASE WHEN regexp_full_match(trim(LoanAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanAmount) AS DOUBLE) END AS v FROM small_loans)
SELECT CAST(floor(v / 10000) * 10000 AS BIGINT) AS bucket_low, CAST(count(*) AS BIGINT) AS loans, sum(v) AS total_amount
FROM t WHERE v >= 0 GROUP BY 1
