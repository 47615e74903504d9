-- add_to_cart_rate: reference result stated in DuckDB SQL over the raw tables.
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
, r AS (SELECT product, CASE WHEN product <> '' THEN regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '/product/[^/#]*(.*)', 1) END AS rest FROM h WHERE product <> ''),
a AS (SELECT product, CAST(count(*) FILTER (WHERE rest = '') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE rest = '/add_to_cart') AS BIGINT) AS carts FROM r GROUP BY product)
SELECT product, views, carts, CASE WHEN views <> 0 THEN CAST(carts AS DOUBLE) / views END AS cart_rate
FROM a WHERE views + carts > 0
