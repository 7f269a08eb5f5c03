-- Each official World month, its year's published figure, and whether that year is benchmarked.
WITH months AS (
    SELECT commodity_key, flow_key, date_key, primary_value_usd, date_key // 100 AS year,
        if(flow_key = 1, 'X', 'M') AS flow_code, min(hs6_reported) OVER same_year AS hs6,
        count(*) OVER same_year = 12 AND sum(primary_value_usd) OVER same_year > 0 AS is_whole
    FROM fact_trade
    WHERE perspective_key = 1 AND partner_code_src = '0'
    WINDOW same_year AS (PARTITION BY commodity_key, flow_key, date_key // 100)
)
SELECT commodity_key, flow_key, date_key, primary_value_usd AS value_usd, annual_usd,
    coalesce(is_whole AND annual_usd > 0, false) AS benchmarked
FROM months LEFT JOIN {{annual_vs_monthly}} USING (hs6, flow_code, year)
