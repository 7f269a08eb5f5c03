-- Turnover at every prefix of each report's three paths.
WITH paths AS (
    SELECT flow_key, usd, unnest(['TIME', 'GEOGRAPHY', 'PRODUCT']) AS hierarchy, unnest([
        [calendar_year::VARCHAR, printf('%d-Q%d', calendar_year, (date_key % 100 - 1) // 3 + 1),
            printf('%d-%02d', calendar_year, date_key % 100)],
        [region, partner_code, hs6],
        [hs6[:2], hs6[:4], hs6]]) AS path
    FROM {{official_bilateral}} JOIN dim_commodity USING (commodity_key)
)
SELECT hierarchy, depth::INT AS depth, path[:depth][1] AS level_1, path[:depth][2] AS level_2,
    path[:depth][3] AS level_3, flow_key, sum(usd) AS total_value_usd, count(*) AS record_count
FROM (SELECT *, unnest(range(4)) AS depth FROM paths)
GROUP BY ALL
