-- status_method_counts: reference result stated in DuckDB SQL over the raw tables.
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
, q AS (
  SELECT split_part(regexp_extract(value, '^[^"]*"([^"]*)"', 1), ' ', 1) AS method,
    regexp_extract(value, '^[^"]*"[^"]*" ([^ ]*)', 1) AS stok
  FROM h WHERE regexp_matches(value, '^[^"]*"[^"]*"'))
SELECT method, CASE WHEN regexp_full_match(stok, '[0-9]{3}') THEN stok END AS status, CAST(count(*) AS BIGINT) AS lines
FROM q GROUP BY 1, 2
