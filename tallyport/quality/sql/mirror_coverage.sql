-- Lines and months of the mirror file in three breakdowns.
WITH mirror AS (
    SELECT *, if(is_month, period, NULL) AS valid FROM {{trimmed_lines}}
        WHERE staging_file = 'mirror'
)
SELECT 'RECON' AS breakdown, reporter_code, mirror_role, hs6_original, NULL AS batch_id,
    count(*) AS row_count, count(DISTINCT valid) AS month_count
FROM mirror WHERE mirror_role IS DISTINCT FROM 'INFO_EXTRA' GROUP BY ALL
UNION ALL
SELECT 'BATCH', NULL, NULL, NULL, batch_id, count(*), count(DISTINCT valid) FROM mirror GROUP BY ALL
UNION ALL
SELECT 'INFO_EXTRA', NULL, NULL, NULL, NULL, count(*), count(DISTINCT valid)
FROM mirror WHERE mirror_role = 'INFO_EXTRA'
