-- loans_per_naics_sector: reference result stated in DuckDB SQL over the raw tables.
WITH t AS (
  SELECT 'small' AS feed, NAICSCode, CASE WHEN regexp_full_match(trim(JobsRetained), '[+-]?[0-9]+') THEN TRY_CAST(trim(JobsRetained) AS INTEGER) END AS jobs FROM small_loans
  UNION ALL SELECT 'large', NAICSCode, CASE WHEN regexp_full_match(trim(JobsRetained), '[+-]?[0-9]+') THEN TRY_CAST(trim(JobsRetained) AS INTEGER) END FROM large_loans)
SELECT feed, CASE WHEN regexp_full_match(NAICSCode, '[0-9]{6}') THEN substr(NAICSCode, 1, 2) END AS sector,
  CAST(count(*) AS BIGINT) AS loans, CAST(sum(jobs) AS BIGINT) AS jobs
FROM t GROUP BY 1, 2
