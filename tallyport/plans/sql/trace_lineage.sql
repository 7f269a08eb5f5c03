-- Each batch's staged rows and facts after a refresh. Staged rows that can load are `accepted`.
WITH partners AS MATERIALIZED {{refreshed_partners}},
commodities AS MATERIALIZED {{refreshed_commodities}},
trade AS MATERIALIZED {{incoming_trade}},
rates AS MATERIALIZED {{extract_tariffs}},
indicators AS MATERIALIZED {{extract_macro}},
accepted_rates AS (
    SELECT year * 100 AS date_key, partner_key, commodity_key,
        if(tariff_type = 'MFN', 1, 2) AS tariff_type_key, combo_type AS combo_code
    FROM (SELECT *, (SELECT min(hs6) FROM commodities WHERE old_hs6 = r.hs6) AS successor
        FROM rates r) r
    JOIN partners p ON p.partner_code = CASE
        WHEN NOT starts_with(combo_type, 'VN_IMPORT') THEN reporter_code
        WHEN r.partner_code = '000' THEN '0' ELSE r.partner_code END
    JOIN commodities c ON c.hs6 = coalesce(successor, r.hs6)
    WHERE combo_type IS NOT NULL AND tariff_type IN ('MFN', 'PREF')
), accepted_indicators AS (
    SELECT year * 100 AS date_key,
        (SELECT min(partner_key) FROM partners WHERE iso3 = country_iso3) AS partner_key,
        list_position(['NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'FP.CPI.TOTL.ZG', 'PA.NUS.FCRF',
            'NE.TRD.GNFS.ZS'], indicator) AS indicator_key
    FROM indicators WHERE country_iso3 IN (SELECT iso3 FROM partners) AND indicator_key IS NOT NULL
), entries (fact_table, batch_id, kind, date_key) AS (
    SELECT 'fact_trade', batch_id, 'staged', NULL::INT FROM {{trimmed_lines}}
    UNION ALL SELECT 'fact_trade', batch_id, 'accepted', NULL
        FROM {{trimmed_lines}} ANTI JOIN {{trade_load_rejects}} USING (line_id)
    UNION ALL SELECT 'fact_trade', batch_id, 'loaded', date_key FROM trade
    UNION ALL SELECT 'fact_trade', batch_id, 'earlier', date_key FROM fact_trade
        ANTI JOIN trade USING (date_key, partner_key, commodity_key, flow_key, perspective_key)
    UNION ALL SELECT 'fact_tariff', 'wits_week2', 'staged', NULL FROM rates
    UNION ALL SELECT 'fact_tariff', 'wits_week2', 'accepted', NULL FROM accepted_rates
    UNION ALL SELECT 'fact_tariff', 'wits_week2', 'loaded', date_key
        FROM (SELECT DISTINCT * FROM accepted_rates)
    UNION ALL SELECT 'fact_tariff', NULL, 'earlier', date_key FROM fact_tariff ANTI JOIN
        accepted_rates USING (date_key, partner_key, commodity_key, tariff_type_key, combo_code)
    UNION ALL SELECT 'fact_macro', 'wb_week2', 'staged', NULL FROM indicators
    UNION ALL SELECT 'fact_macro', 'wb_week2', 'accepted', NULL FROM accepted_indicators
    UNION ALL SELECT 'fact_macro', 'wb_week2', 'loaded', date_key
        FROM (SELECT DISTINCT * FROM accepted_indicators)
    UNION ALL SELECT 'fact_macro', NULL, 'earlier', date_key FROM fact_macro
        ANTI JOIN accepted_indicators USING (date_key, partner_key, indicator_key)
), counted AS (
    SELECT fact_table, batch_id, count(*) FILTER (kind = 'staged') AS staged,
        count(*) FILTER (kind = 'accepted') AS accepted,
        count(*) FILTER (kind = 'loaded') AS loaded,
        count(*) FILTER (kind = 'earlier') AS earlier, min(date_key) AS first_date_key,
        max(date_key) AS last_date_key
    FROM entries GROUP BY ALL
)
SELECT fact_table, batch_id, staged AS staged_rows, staged - accepted AS rejected_rows,
    accepted - loaded AS superseded_rows, loaded AS loaded_rows, earlier AS earlier_rows,
    loaded + earlier AS fact_rows, first_date_key, last_date_key
FROM counted
