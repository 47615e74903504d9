-- weekly_product_trend: reference result stated in DuckDB SQL over the raw tables.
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
, w AS (
  SELECT product, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week_start, count(*) AS hits
  FROM h WHERE product <> '' AND ts IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(week_start) OVER (PARTITION BY product ORDER BY week_start) AS pw,
    lag(hits) OVER (PARTITION BY product ORDER BY week_start) AS ph FROM w)
SELECT product, week_start, CAST(hits AS BIGINT) AS hits,
  CAST(CASE WHEN pw + INTERVAL 7 DAY = week_start THEN ph ELSE 0 END AS BIGINT) AS prev_hits,
  CASE WHEN pw + INTERVAL 7 DAY = week_start AND ph > 0 THEN CAST(hits AS DOUBLE) / ph - 1.0 END AS change
FROM l
