-- Each link from an old code with trade before the cutover, and its product's trade since.
WITH world AS (
    SELECT * FROM fact_trade WHERE perspective_key = 1 AND partner_code_src = '0'
), supplies AS (
    SELECT flow_key, hs6_reported AS old_code, sum(primary_value_usd) AS supply
    FROM world WHERE date_key < 202200 GROUP BY ALL
), demands AS (
    SELECT flow_key, commodity_key, sum(primary_value_usd) AS demand
    FROM world WHERE date_key >= 202200 GROUP BY ALL
)
SELECT flow_key, old_code, hs6, supply, greatest(demand, 0) AS demand
FROM supplies
JOIN dim_commodity ON old_code IN (hs6, old_hs6) OR list_contains(split_from, old_code)
LEFT JOIN demands USING (flow_key, commodity_key)
WHERE supply > 0
