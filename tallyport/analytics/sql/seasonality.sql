-- Each calendar month's mean against the mean of the months' means.
WITH months AS (
    SELECT date_key % 100 AS month, flow_key, sum(total) / count(*) AS mean, min(total) AS low,
        max(total) AS high, count(*) AS year_count
    FROM (SELECT date_key, flow_key, sum(usd) AS total FROM {{official_reports}} GROUP BY ALL)
    GROUP BY ALL
)
SELECT month, flow_key, mean::DECIMAL(38, 6)::DECIMAL(28, 0) AS avg_monthly_value,
    low::DECIMAL(28, 0) AS min_monthly_value, high::DECIMAL(28, 0) AS max_monthly_value, year_count,
    (100 * mean / nullif(base, 0))::DECIMAL(38, 9)::DECIMAL(28, 2) AS seasonal_index,
    if(10 * mean > 11 * base, 'PEAK', if(10 * mean < 9 * base, 'LOW', 'NORMAL')) AS season_label
FROM months JOIN (SELECT flow_key, avg(mean) AS base FROM months GROUP BY ALL) USING (flow_key)
