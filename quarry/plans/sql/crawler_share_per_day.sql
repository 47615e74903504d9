-- crawler_share_per_day: reference result stated in DuckDB SQL over the raw tables.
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
, a AS (
  SELECT CAST(ts AS DATE) AS day, string_split(value, '"') AS parts, product FROM h WHERE ts IS NOT NULL),
b AS (SELECT day, COALESCE(len(parts) >= 7 AND regexp_matches(parts[6], '(?i)bot|crawl|spider|slurp|curl|wget|python-requests|httpclient|okhttp|go-http-client'), false) AS tool, product <> '' AS hit FROM a),
c AS (SELECT day, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE tool) AS BIGINT) AS tool_lines,
    CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS product_hits, CAST(count(*) FILTER (WHERE hit AND tool) AS BIGINT) AS tool_product_hits
  FROM b GROUP BY day)
SELECT day, lines, tool_lines, CASE WHEN lines <> 0 THEN CAST(tool_lines AS DOUBLE) / lines END AS tool_line_share,
  product_hits, tool_product_hits, CASE WHEN product_hits <> 0 THEN CAST(tool_product_hits AS DOUBLE) / product_hits END AS tool_hit_share
FROM c
