-- Estimated mirror lines by reporter, by role and for reconciliation.
WITH mirror AS (
    SELECT coalesce(reporter_code, '?') AS reporter, coalesce(mirror_role, '?') AS role,
        nullif(lower(is_reported) = 'false', false) AS estimate
    FROM {{trimmed_lines}}
    WHERE staging_file = 'mirror'
), counts (breakdown, member, row_count, estimated_count) AS (
    SELECT 'REPORTER', reporter, count(*), count(estimate) FROM mirror GROUP BY reporter
    UNION ALL SELECT 'ROLE', role, count(*), count(estimate) FROM mirror GROUP BY role
    UNION ALL SELECT 'RECON', 'ALL', count(*), count(estimate) FROM mirror
        WHERE role <> 'INFO_EXTRA'
)
SELECT *,
    coalesce(100 * estimated_count / nullif(row_count, 0), 0)::DECIMAL(38, 12)::DECIMAL(5, 2)
        AS pct_estimated,
    if(breakdown = 'RECON', if(2 * estimated_count > row_count, 'FILTER_BY_DEFAULT', 'KEEP_ALL'),
        NULL)
        AS advice
FROM counts
