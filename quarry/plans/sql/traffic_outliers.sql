-- traffic_outliers: each hour against the same hour of the days around it, over the raw log.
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

, c AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS n FROM h WHERE ts IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT date_trunc('day', hour) AS day FROM c),
g AS (SELECT day, day + to_hours(k) AS hour FROM d, range(24) AS r(k)),
f AS (SELECT g.day, g.hour, COALESCE(c.n, 0) AS lines FROM g LEFT JOIN c ON g.hour = c.hour),
p2 AS (SELECT a.hour, a.lines, b.lines AS other FROM f a JOIN f b ON a.hour <> b.hour
    AND epoch(a.hour) % 86400 = epoch(b.hour) % 86400 AND abs(epoch(a.hour) - epoch(b.hour)) <= 7 * 86400),
u AS (SELECT hour, median(other) AS usual FROM p2 GROUP BY hour),
s AS (SELECT p2.hour, any_value(u.usual) AS usual, median(abs(p2.other - u.usual)) AS spread FROM p2 JOIN u ON p2.hour = u.hour GROUP BY p2.hour),
m AS (SELECT hour, usual, 5 * greatest(spread, sqrt(usual), 1) AS margin FROM s)
SELECT f.hour, CAST(f.lines AS BIGINT) AS lines, m.usual, m.margin, abs(f.lines - m.usual) > m.margin AS outlier
FROM f LEFT JOIN m ON f.hour = m.hour
