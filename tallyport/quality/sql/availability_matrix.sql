-- What each relevant trial call shows, and the action that follows.
WITH calls AS (
    SELECT * REPLACE (try_cast(trunc(try_cast(row_count AS DECIMAL(38, 19))) AS BIGINT)
        AS row_count),
        lower(trim(coalesce(ok, ''), ' ')) IN ('true', '1', 'yes', 'y', 'ok', '✅') AS succeeded
    FROM probe_results
    WHERE feed IN ('tariff', 'macro')
        OR (feed = 'trade' AND (test_name ILIKE '%annual%' OR test_name ILIKE '%monthly%'))
)
SELECT test_name, tested_at,
    CASE WHEN feed = 'trade' THEN 'TRADE_SMOKE' WHEN feed = 'macro' THEN 'MACRO_INDICATOR'
        WHEN test_name LIKE '%MFN%' THEN 'TARIFF_MFN' WHEN test_name LIKE '%PREF%'
            THEN 'TARIFF_PREF'
        ELSE 'TARIFF_OTHER' END AS coverage_area,
    if(feed = 'trade', flatten([regexp_extract_all(test_name, pattern)
        FOR pattern IN ['20\d\dM\d\d', '20\d\d\d\d', '20\d\d']])[1], NULL) AS year_or_month,
    row_count,
    if(succeeded, CASE row_count > 0 WHEN true THEN 'YES' WHEN false THEN 'NO' ELSE 'UNKNOWN' END,
        'NO')
        AS available,
    CASE WHEN available = 'YES' THEN 'AVAILABLE'
        WHEN feed = 'trade' AND succeeded AND row_count = 0 THEN 'NO_DATA_BUT_API_OK'
        ELSE 'MISSING_OR_FAILED' END AS coverage_status,
    CASE coverage_area
        WHEN 'TARIFF_MFN' THEN 'TARIFF_BASELINE_' || if(available = 'YES', 'AVAILABLE', 'RISK')
        WHEN 'TARIFF_PREF'
            THEN 'TARIFF_PREF_' || if(available = 'YES', 'AVAILABLE', 'COVERAGE_RISK')
        WHEN 'TARIFF_OTHER' THEN 'NEEDS_REVIEW'
        WHEN 'MACRO_INDICATOR' THEN 'MACRO_CONTEXT_' || if(available = 'YES', 'AVAILABLE', 'RISK')
        ELSE CASE coverage_status WHEN 'AVAILABLE' THEN 'TRADE_SOURCE_AVAILABLE'
            WHEN 'NO_DATA_BUT_API_OK' THEN 'TRADE_RECENT_YEAR_GAP' ELSE 'RETRY_REQUIRED' END
    END AS scope_recommendation
FROM calls
