-- client_sessions: reference result stated in DuckDB SQL over the raw tables.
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
, cl AS (SELECT * FROM h WHERE ip <> '' AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
  FROM cl WINDOW w AS (PARTITION BY ip ORDER BY ts)),
sid AS (SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM g),
sess AS (SELECT ip, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE product <> '') AS BIGINT) AS product_hits,
    bool_or(product <> '' AND (CASE WHEN product <> '' THEN regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '/product/[^/#]*(.*)', 1) END) = '') AS v, bool_or(product <> '' AND (CASE WHEN product <> '' THEN regexp_extract(regexp_extract(url, '^([^?#]*)', 1), '/product/[^/#]*(.*)', 1) END) = '/add_to_cart') AS c,
    bool_or(split_part(url, '?', 1) = '/checkout') AS k
  FROM sid GROUP BY ip, s)
SELECT ip, session_start, session_end, lines, product_hits FROM sess
