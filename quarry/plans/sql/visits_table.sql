-- visits_table: every visit with counts, entry host and products, over the raw log.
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

, cl AS (
  SELECT *, lower(regexp_extract(string_split(value, '"')[4], '://([^/:?#]*)', 1)) AS host,
    len(string_split(value, '"')) >= 7 AND instr(string_split(value, '"')[4], '://') > 0 AS referred,
    CASE WHEN product <> '' THEN regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '/product/[^/#]*(.*)', 1) END AS rest
  FROM h WHERE ip <> '' AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
  FROM cl WINDOW w AS (PARTITION BY ip ORDER BY ts)),
sid AS (SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS lines,
  count(*) FILTER (WHERE product <> '') AS product_hits,
  (list(CASE WHEN referred AND host <> '' THEN host END ORDER BY ts, line_id))[1] AS entry_host,
  count(*) FILTER (WHERE rest = '') AS views,
  count(*) FILTER (WHERE rest = '/add_to_cart') AS carts,
  count(*) FILTER (WHERE split_part(url, '?', 1) = '/checkout') AS checkouts,
  coalesce(list_sort(list_distinct(list(product) FILTER (WHERE product <> ''))), []) AS products,
  CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) AS day
FROM sid GROUP BY ip, s
