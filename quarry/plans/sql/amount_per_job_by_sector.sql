-- amount_per_job_by_sector: reference result stated in DuckDB SQL over the raw tables.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(NAICSCode, '[0-9]{6}') THEN substr(NAICSCode, 1, 2) END AS sector,
    CASE WHEN regexp_full_match(trim(LoanAmount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LoanAmount) AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(trim(JobsRetained), '[+-]?[0-9]+') THEN TRY_CAST(trim(JobsRetained) AS INTEGER) END AS jobs FROM small_loans)
SELECT sector, CAST(count(*) AS BIGINT) AS loans, sum(amount) AS total_amount, CAST(sum(jobs) AS BIGINT) AS total_jobs,
  CASE WHEN sum(jobs) <> 0 THEN sum(amount) / sum(jobs) END AS amount_per_job
FROM t WHERE amount IS NOT NULL AND jobs IS NOT NULL GROUP BY sector
