-- audit_band_conversion: reference result stated in DuckDB SQL over the raw tables.
WITH t AS (SELECT LoanRange, CASE
      WHEN regexp_full_match(LoanRange, '[a-z] \$5-10 million') THEN 7500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$2-5 million') THEN 3500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$1-2 million') THEN 1500000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$350,000-1 million') THEN 675000.0
      WHEN regexp_full_match(LoanRange, '[a-z] \$150,000-350,000') THEN 250000.0
      ELSE CASE WHEN regexp_full_match(trim(LoanRange), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanRange) AS DOUBLE) END
    END AS amt FROM large_loans WHERE State = 'TX')
SELECT LoanRange, CAST(count(*) AS BIGINT) AS RecordCount FROM t
WHERE LoanRange IS NOT NULL AND amt IS NULL GROUP BY LoanRange
