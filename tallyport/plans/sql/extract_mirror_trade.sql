-- The mirror staging file.
SELECT * EXCLUDE (file_id, saved_at, kind, position, is_latest)
FROM {{staged_records}}
WHERE is_latest AND kind = 'mir'
