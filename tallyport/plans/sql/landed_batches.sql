-- The audit dimension after the load, without its surrogate key.
SELECT staging_file, batch_id, source_system, max(extracted_time) AS extracted_at,
    count(*) AS row_count
FROM {{trimmed_lines}}
WHERE batch_id IS NOT NULL
GROUP BY ALL
