-- The current version of each delivered log.
SELECT * FROM log_files
WHERE source_file SIMILAR TO '(events|ngl_b|ngl_e|allstar)/[^/]+'
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY modified_at DESC, delivery_id DESC) = 1
