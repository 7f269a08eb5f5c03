-- The coverage matrix counted by area, status and action.
WITH matrix (area, status, action) AS (
    SELECT coverage_area, coverage_status, scope_recommendation FROM {{availability_matrix}}
    UNION ALL
    SELECT 'TRADE_MIRROR', discrepancy_level, CASE discrepancy_level
        WHEN 'LOW' THEN 'CORE_CANDIDATE'
        WHEN 'MODERATE' THEN 'CORE_CANDIDATE_WITH_FLAG'
        WHEN 'HIGH' THEN 'RECONCILIATION_DEMO'
        WHEN 'MISSING_VN_REPORTED' THEN 'MIRROR_FALLBACK_DEMO'
        WHEN 'MISSING_MIRROR' THEN 'VN_REPORTED_ONLY_RISK'
        WHEN 'NO_DATA_BOTH' THEN 'EXCLUDE_OR_RETEST'
        WHEN 'API_ERROR' THEN 'RETRY_REQUIRED'
        ELSE 'NEEDS_REVIEW' END
    FROM {{compared_cases}}
)
SELECT breakdown, member, count(*) AS row_count
FROM (
    SELECT unnest(['AREA', 'STATUS', 'ACTION']) AS breakdown,
        unnest([area, status, action]) AS member
    FROM matrix
)
GROUP BY ALL
