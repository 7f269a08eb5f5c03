-- The seasonal profile of each product and flow over the published years.
WITH months AS (
    SELECT hs6, flow_key, date_key % 100 AS month, count(DISTINCT calendar_year) AS year_count,
        sum(usd) / count(DISTINCT calendar_year) AS mean
    FROM {{official_bilateral}} JOIN dim_commodity USING (commodity_key)
    WHERE calendar_year BETWEEN 2015 AND 2023
    GROUP BY ALL
)
SELECT hs6, flow_key, month, year_count, mean AS avg_monthly_value,
    100 * mean / nullif(base, 0) AS seasonal_index,
    if(10 * mean > 11 * base, 'PEAK', if(10 * mean < 9 * base, 'LOW', 'NORMAL')) AS season_label
FROM months
JOIN (SELECT hs6, flow_key, avg(mean) AS base FROM months GROUP BY ALL) USING (hs6, flow_key)
