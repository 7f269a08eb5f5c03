-- The decision on each listed product and flow.
WITH annual AS {{latest_annual}}, candidates AS (
    SELECT hs6, expect_kw, 'X' AS flow_code FROM dim_commodity WHERE side IN ('EXPORT', 'BOTH')
    UNION ALL
    SELECT hs6, expect_kw, 'M' FROM dim_commodity WHERE side IN ('IMPORT', 'BOTH')
), described AS (
    SELECT hs6, flow_code, a.value_usd AS value_2022, b.value_usd AS value_2023,
        coalesce(nullif(b.cmd_desc, ''), nullif(a.cmd_desc, '')) AS cmd_desc, a.ok
            AND b.ok AS fetched,
        regexp_extract_all(coalesce(expect_kw, ''), '\S+') AS words
    FROM candidates
    LEFT JOIN (FROM annual WHERE year = 2022) a USING (hs6, flow_code)
    LEFT JOIN (FROM annual WHERE year = 2023) b USING (hs6, flow_code)
)
SELECT * EXCLUDE (fetched, words),
    CASE WHEN cmd_desc IS NULL THEN 'NO_DESCRIPTION'
        WHEN [w FOR w IN words IF NOT contains(lower(cmd_desc), w)] = [] THEN 'MATCH'
        ELSE 'RECHECK' END AS name_match,
    CASE WHEN NOT fetched THEN 'API_ERROR' WHEN value_2023 > 0 THEN 'KEEP'
        WHEN value_2022 > 0 THEN 'KEEP_FLAG_RECENT_GAP' ELSE 'REPLACE_OR_DROP' END AS decision
FROM described
