-- Each lane's trade in the years with known GDP and exchange rate, less all-zero groups.
WITH yearly AS (
    SELECT flow_key, partner_key, commodity_key, date_key // 100 AS year,
        sum(primary_value_usd) AS total
    FROM fact_trade JOIN dim_partner USING (partner_key)
    WHERE perspective_key = 1 AND NOT is_aggregate AND NOT is_home
    GROUP BY ALL
), economies AS (
    SELECT partner_key, date_key // 100 AS year, g.value::DOUBLE AS gdp, r.value::DOUBLE AS rate
    FROM fact_macro g JOIN fact_macro r USING (partner_key, date_key)
    WHERE g.indicator_key = 1 AND r.indicator_key = 4 AND g.value > 0 AND r.value > 0
        AND date_key BETWEEN 201500 AND 202300
)
SELECT flow_key, partner_key, commodity_key, year, greatest(total, 0)::DOUBLE AS y, gdp, rate
FROM (SELECT DISTINCT flow_key, partner_key, commodity_key FROM yearly)
JOIN economies USING (partner_key)
LEFT JOIN yearly USING (flow_key, partner_key, commodity_key, year)
QUALIFY max(y) OVER (PARTITION BY flow_key, commodity_key, partner_key) > 0
    AND max(y) OVER (PARTITION BY flow_key, commodity_key, year) > 0
