-- The macro fact after the load.
WITH keyed AS (
    SELECT year * 100 AS date_key,
        (SELECT min(partner_key) FROM dim_partner WHERE iso3 = country_iso3) AS partner_key,
        list_position(['NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'FP.CPI.TOTL.ZG', 'PA.NUS.FCRF',
            'NE.TRD.GNFS.ZS'], indicator) AS indicator_key,
        try_cast(value::VARCHAR AS DECIMAL(18, 2)) AS value
    FROM {{extract_macro}}
), incoming AS (
    SELECT date_key, partner_key, indicator_key, max(value) AS value
    FROM keyed WHERE partner_key IS NOT NULL AND indicator_key IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * EXCLUDE (macro_key) FROM fact_macro
ANTI JOIN incoming USING (date_key, partner_key, indicator_key)
