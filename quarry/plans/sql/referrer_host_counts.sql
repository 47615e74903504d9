-- referrer_host_counts: reference result stated in DuckDB SQL over the raw tables.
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
, a AS (SELECT string_split(value, '"') AS parts, product FROM h),
r AS (SELECT parts[4] AS ref, product FROM a WHERE len(parts) >= 7),
k AS (SELECT lower(regexp_extract(ref, '://([^/:?#]*)', 1)) AS host, product FROM r WHERE contains(ref, '://'))
SELECT host, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE product <> '') AS BIGINT) AS product_hits
FROM k WHERE host <> '' GROUP BY host
