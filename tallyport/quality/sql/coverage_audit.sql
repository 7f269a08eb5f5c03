-- World months per landed product, flow and year.
WITH home AS (
    SELECT * FROM {{trimmed_lines}}
    WHERE staging_file <> 'mirror' AND is_month AND regexp_full_match(code, '[0-9]{6}')
), grid AS (
    SELECT *, unnest(range(2015, 2025))::INT AS year
    FROM (SELECT DISTINCT code AS hs6, unnest(['X', 'M']) AS flow_code FROM home)
), world AS (
    SELECT code AS hs6, flow_code, period[:4]::INT AS year, count(DISTINCT period) AS seen,
        count(*) FILTER (staging_file = 'core') AS core_rows
    FROM home WHERE partner_code = '0'
    GROUP BY 1, 2, 3
)
SELECT hs6, flow_code, year, coalesce(seen, 0)::INT AS months,
    CASE WHEN year = 2024 THEN coalesce('HAS_' || seen, 'GAP2024')
        WHEN seen = 12 THEN 'OK'
        WHEN year < 2022 AND old_hs6 IS NOT NULL AND coalesce(core_rows, 0) = 0
            THEN 'BRIDGE_MISSING'
        ELSE coalesce('PARTIAL_' || seen, 'FAIL_EMPTY') END AS status,
    CASE status[:4] WHEN 'BRID' THEN 'FAIL' WHEN 'FAIL' THEN 'FAIL' WHEN 'PART' THEN 'WARN'
        ELSE 'PASS' END AS severity
FROM grid LEFT JOIN world USING (hs6, flow_code, year) LEFT JOIN dim_commodity USING (hs6)
