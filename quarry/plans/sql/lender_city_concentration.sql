-- lender_city_concentration: reference result stated in DuckDB SQL over the raw tables.
WITH per AS (
  SELECT City, Lender, count(*) AS n FROM small_loans WHERE City IS NOT NULL AND Lender IS NOT NULL GROUP BY City, Lender
)
SELECT City, CAST(sum(n) AS BIGINT) AS loans, CAST(count(*) AS BIGINT) AS lenders,
  CAST(max(n) AS DOUBLE) / sum(n) AS top_lender_share,
  CAST(sum(n * n) AS DOUBLE) / (sum(n) * sum(n)) AS hhi
FROM per GROUP BY City
