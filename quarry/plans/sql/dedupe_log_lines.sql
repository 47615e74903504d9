-- dedupe_log_lines: reference result stated in DuckDB SQL over the raw tables.
SELECT value, CAST(count(*) AS BIGINT) AS deliveries, arg_min(line_id, (arrived_at, line_id)) AS first_line_id,
  min(arrived_at) AS first_arrived_at
FROM access_log GROUP BY value
