-- Rates of trial calls against the staged ones.
WITH calls AS (
    SELECT unnest(regexp_extract(url, 'reporter/(\d+)/partner/(\d+)/product/(\d+)/year/(\d{4})',
            ['reporter_code', 'partner_code', 'hs6', 'year'])),
        try_cast(sample_json AS JSON) -> 'obs' AS obs
    FROM probe_results
), anchors AS (
    SELECT reporter_code, partner_code, hs6, try_cast(year AS INT) AS year,
        obs ->> 'TARIFFTYPE' AS tariff_type,
        try_cast(obs ->> 'OBS_VALUE' AS DECIMAL(9, 4)) AS anchor_pct
    FROM calls
), rates AS (
    SELECT reporter_code, partner_code, hs6, year, tariff_type,
        first(rate_pct ORDER BY nomenclature DESC, rate_pct DESC NULLS LAST) AS staged_pct
    FROM {{staged_rates}}
    GROUP BY ALL
)
SELECT *, CASE abs(staged_pct - anchor_pct) <= 0.001
    WHEN true THEN 'MATCH' WHEN false THEN 'MISMATCH' ELSE 'MISSING' END AS status
FROM anchors LEFT JOIN rates USING (reporter_code, partner_code, hs6, year, tariff_type)
WHERE year IS NOT NULL AND anchor_pct IS NOT NULL
