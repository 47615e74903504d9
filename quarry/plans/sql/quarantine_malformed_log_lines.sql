-- quarantine_malformed_log_lines: reference result stated in DuckDB SQL over the raw tables.
SELECT line_id, source_file, value FROM access_log
WHERE NOT COALESCE(regexp_full_match(value, '[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] "[A-Z]+ [^ "]+ HTTP/[^ "]*" [0-9]{3} ([0-9]+|-)( "[^"]*" "[^"]*")?'), false)
