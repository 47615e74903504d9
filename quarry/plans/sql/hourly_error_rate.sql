-- hourly_error_rate: reference result stated in DuckDB SQL over the raw tables.
WITH p AS (
  SELECT line_id, source_file, arrived_at, value,
    split_part(value, ' ', 1) AS ip,
    regexp_extract(value, '([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})', 1) AS date,
    COALESCE(string_split(value, ' ')[7], '') AS url
  FROM access_log
),
h AS (
  SELECT *, replace(regexp_extract(split_part(url, '?', 1), '/product/([^/?#]*)', 1), '%20', ' ') AS product,
    try_strptime(date, '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM p
)
, st AS (
  SELECT h.*, regexp_extract(value, '^[^"]*"[^"]*" ([^ ]*)', 1) AS stok,
    regexp_extract(value, '^[^"]*"[^"]*" [^ ]* ([^ ]*)', 1) AS btok FROM h
),
sv AS (
  SELECT *, CASE WHEN regexp_full_match(stok, '[0-9]{3}') THEN stok END AS status,
    CASE WHEN regexp_full_match(btok, '[0-9]+') THEN COALESCE(TRY_CAST(btok AS BIGINT), 0) ELSE 0 END AS bytes
  FROM st WHERE ts IS NOT NULL
),
s3 AS (SELECT * FROM sv WHERE status IS NOT NULL)
SELECT date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE CAST(status AS INTEGER) BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
  CAST(count(*) FILTER (WHERE CAST(status AS INTEGER) BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
  CAST(count(*) FILTER (WHERE CAST(status AS INTEGER) BETWEEN 500 AND 599) AS DOUBLE) / count(*) AS error_rate
FROM s3 GROUP BY 1
