-- top_lenders_per_city: reference result stated in DuckDB SQL over the raw tables.
WITH a AS (SELECT City, Lender, count(*) AS loans FROM small_loans WHERE City IS NOT NULL AND Lender IS NOT NULL GROUP BY City, Lender),
r AS (SELECT City, CAST(row_number() OVER (PARTITION BY City ORDER BY loans DESC, Lender ASC) AS INTEGER) AS rank, Lender, CAST(loans AS BIGINT) AS loans FROM a)
SELECT * FROM r WHERE rank <= 3
