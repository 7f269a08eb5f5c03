-- Each annual figure against the sum of its months.
SELECT hs6, flow_code, year, if(ok, value_usd, NULL) AS annual_usd, monthly_usd,
    annual_usd - monthly_usd AS diff_usd,
    CASE WHEN annual_usd IS NULL AND (monthly_usd IS NULL OR monthly_usd = 0) THEN 'NO_DATA'
        WHEN abs(diff_usd) > 0.01 THEN 'WARN_MISMATCH'
        WHEN abs(diff_usd) <= 0.01 THEN 'MATCH' ELSE 'WARN_PARTIAL' END AS status,
    CASE WHEN abs(diff_usd) > 1 THEN 'SOURCE_LEVEL_DIFF' WHEN abs(diff_usd) > 0.01 THEN 'ROUNDING'
        WHEN diff_usd IS NOT NULL THEN 'MATCH' END AS tier,
    coalesce(tier = 'SOURCE_LEVEL_DIFF' AND 100 * abs(diff_usd) > abs(annual_usd), false) AS flagged
FROM {{latest_annual}} FULL JOIN {{world_years}} USING (hs6, flow_code, year)
