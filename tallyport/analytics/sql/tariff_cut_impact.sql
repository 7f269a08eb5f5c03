-- Growth after tariff cuts and elsewhere, and the slope on rate changes less their yearly means.
WITH lanes AS (
    SELECT partner_key, commodity_key, commodity_group, flow_key, date_key // 100 AS year,
        sum(primary_value_usd) AS total
    FROM fact_trade JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
    WHERE perspective_key = 1 AND NOT is_aggregate
    GROUP BY 1, 2, 3, 4, 5 HAVING total > 0
), rated AS (
    SELECT l.*, min(ad_valorem_pct) AS rate
    FROM lanes l
    JOIN fact_tariff t ON t.commodity_key = l.commodity_key AND t.date_key = l.year * 100
    JOIN dim_partner p ON p.partner_key = t.partner_key
    WHERE ad_valorem_pct >= 0 AND CASE concat_ws('/', flow_key, combo_code, tariff_type_key)
        WHEN '1/MKT_EXPORT_MFN/1' THEN t.partner_key = l.partner_key
        WHEN '2/VN_IMPORT_PREF/2' THEN t.partner_key = l.partner_key
        WHEN '2/VN_IMPORT_MFN/1' THEN partner_code = '0' END
    GROUP BY ALL
), changes AS (
    SELECT now.commodity_group, flow_key, now.year, now.rate < earlier.rate AS is_cut,
        ln(now.total) - ln(earlier.total) AS y,
        ln(1 + now.rate / 100) - ln(1 + earlier.rate / 100) AS x
    FROM rated now JOIN rated earlier USING (partner_key, commodity_key, flow_key)
    WHERE earlier.year = now.year - 1
), centred AS (
    SELECT *, x - avg(x) OVER same_year AS dx, y - avg(y) OVER same_year AS dy FROM changes
    WINDOW same_year AS (PARTITION BY commodity_group, flow_key, year)
)
SELECT commodity_group, flow_key, count(*) AS observation_count,
    count(*) FILTER (is_cut) AS cut_count, avg(y) FILTER (is_cut) AS cut_growth,
    avg(y) FILTER (NOT is_cut) AS other_growth,
    if(sum(dx * dx) < 1e-12, NULL, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM centred GROUP BY commodity_group, flow_key
