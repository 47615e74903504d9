-- loan_load_counts: reference result stated in DuckDB SQL over the raw tables.
SELECT 'small_feed' AS stage, CAST(count(*) AS BIGINT) AS RecordCount FROM small_loans
UNION ALL SELECT 'large_feed_in_state', CAST(count(*) AS BIGINT) FROM large_loans WHERE State = 'TX'
UNION ALL SELECT 'loan_data', CAST((SELECT count(*) FROM small_loans) + (SELECT count(*) FROM large_loans WHERE State = 'TX') AS BIGINT)
