-- The core staging file.
SELECT * EXCLUDE (file_id, saved_at, kind, position, is_latest, is_reported, mirror_role,
    hs6_original, maps_to_hs6, hs_nomenclature)
FROM {{staged_records}}
WHERE is_latest AND kind = 'vn'
