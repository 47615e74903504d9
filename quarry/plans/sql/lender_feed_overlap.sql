-- lender_feed_overlap: reference result stated in DuckDB SQL over the raw tables.
WITH s AS (SELECT Lender, count(*) AS n FROM small_loans WHERE Lender IS NOT NULL GROUP BY Lender),
l AS (SELECT Lender, count(*) AS n, count(*) FILTER (WHERE State = 'TX') AS t FROM large_loans WHERE Lender IS NOT NULL GROUP BY Lender)
SELECT s.Lender, CAST(s.n AS BIGINT) AS small_loans, CAST(l.n AS BIGINT) AS large_loans, CAST(l.t AS BIGINT) AS large_in_state
FROM s JOIN l ON s.Lender = l.Lender
