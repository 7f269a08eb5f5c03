-- The stored World months summed per reported code, flow and year.
SELECT hs6_reported AS hs6, ['X', 'M'][flow_key] AS flow_code, date_key // 100 AS year,
    sum(primary_value_usd) AS monthly_usd
FROM fact_trade
WHERE perspective_key = 1 AND partner_code_src = '0'
GROUP BY 1, 2, 3
