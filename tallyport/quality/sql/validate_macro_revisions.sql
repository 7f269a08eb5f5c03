-- Macro values of trial calls against the staged ones.
WITH anchors AS (
    SELECT doc ->> 'countryiso3code' AS country_iso3, doc ->> 'indicator' AS indicator,
        try_cast(regexp_extract(doc ->> 'date', '^[0-9]{4}$') AS INT) AS year,
        try_cast(doc ->> 'value' AS DOUBLE) AS anchor_value
    FROM (SELECT try_cast(sample_json AS JSON) AS doc FROM probe_results WHERE feed = 'macro')
), staged AS (
    SELECT country_iso3, indicator, year, max(value) AS staged_value
    FROM {{extract_macro}}
    GROUP BY ALL
)
SELECT *, abs(staged_value - anchor_value) / abs(anchor_value) AS rel_diff,
    CASE rel_diff <= 0.005
        WHEN true THEN 'MATCH' WHEN false THEN 'WARN_REVISION' ELSE 'MISSING' END AS status
FROM anchors LEFT JOIN staged USING (country_iso3, indicator, year)
WHERE country_iso3 || indicator || year IS NOT NULL AND anchor_value <> 0 AND isfinite(anchor_value)
