-- daily_unique_clients: reference result stated in DuckDB SQL over the raw tables.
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
, cl AS (SELECT *, CAST(ts AS DATE) AS day FROM h WHERE ip <> '' AND ts IS NOT NULL)
SELECT day, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE product <> '') AS BIGINT) AS product_hits,
  CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM cl GROUP BY day
