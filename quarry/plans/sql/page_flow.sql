-- page_flow: moves from page to page within visits, over the raw log.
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

, cl AS (SELECT value, min(line_id) AS line_id, min(ip) AS ip, min(ts) AS ts, min(url) AS url
  FROM h WHERE ip <> '' AND ts IS NOT NULL GROUP BY value),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
  FROM cl WINDOW w AS (PARTITION BY ip ORDER BY ts, line_id)),
sid AS (SELECT *, regexp_extract(url, '^([^?#]*)', 1) AS page,
    sum(brk) OVER (PARTITION BY ip ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS s FROM g),
moves AS (SELECT page, lead(page) OVER (PARTITION BY ip, s ORDER BY ts, line_id) AS next_page
  FROM sid WHERE page LIKE '/%' AND NOT regexp_matches(page, '\.(css|js|png|ico|txt)$'))
SELECT page, next_page, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM moves GROUP BY page, next_page
