-- Every home batch of the scope, its request fingerprint, and whether it is still to be fetched.
WITH wanted AS (
    SELECT 'vn_' || flow_code || '_' || year || '_' || code_list AS batch_id, code_list, flow_code,
        year::INT AS year,
        sha1(flow_code || '|' || year || '|' || string_agg(hs6, ',' ORDER BY hs6))[:16] AS sha
    FROM (
        SELECT *, unnest(range(2015, 2025)) AS year
        FROM (SELECT code_list, hs6, unnest(['X', 'M']) AS flow_code FROM dim_commodity)
    )
    WHERE code_list IS NOT NULL
    GROUP BY code_list, flow_code, year
), listed AS (
    SELECT wanted.*, try_cast(body AS JSON) -> ('$."' || batch_id || '"') AS entry,
        batch_id || '.json' IN (SELECT file_name FROM trade_batches) AS is_saved
    FROM wanted LEFT JOIN {{latest_files}} ON file_name = 'manifest_' || code_list || '.json'
)
SELECT * EXCLUDE (entry, is_saved),
    CASE WHEN entry IS NULL THEN 'NEW'
        WHEN (entry ->> 'sha') IS DISTINCT FROM sha THEN 'CHANGED'
        WHEN NOT is_saved THEN 'FILE_MISSING'
        ELSE 'CURRENT' END AS status,
    status <> 'CURRENT' AS pending
FROM listed
