-- burst_clients: reference result stated in DuckDB SQL over the raw tables.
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
m AS (SELECT ip, date_trunc('minute', ts) AS minute, count(*) AS c FROM cl GROUP BY 1, 2),
p2 AS (SELECT ip, max(c) AS peak_lines FROM m GROUP BY ip),
pm AS (SELECT m.ip, min(m.minute) AS peak_minute, p2.peak_lines FROM m JOIN p2 ON m.ip = p2.ip AND m.c = p2.peak_lines GROUP BY m.ip, p2.peak_lines)
SELECT ip, peak_minute, CAST(peak_lines AS BIGINT) AS peak_lines FROM pm ORDER BY peak_lines DESC, ip ASC LIMIT 20
