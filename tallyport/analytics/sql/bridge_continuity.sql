-- Yearly World totals of bridged products, with the step in their monthly mean.
WITH years AS (
    SELECT hs6, old_hs6, flow_key, date_key // 100 AS calendar_year,
        count(DISTINCT date_key) AS month_count, sum(primary_value_usd) AS as_mapped_usd,
        sum(if(hs6_reported = hs6, primary_value_usd, NULL)) AS as_reported_usd
    FROM fact_trade JOIN dim_commodity USING (commodity_key)
    WHERE perspective_key = 1 AND partner_code_src = '0' AND old_hs6 IS NOT NULL
    GROUP BY ALL
), shifted AS (
    SELECT hs6, flow_key, calendar_year + 1 AS calendar_year, as_mapped_usd / month_count AS earlier
    FROM years
)
SELECT * EXCLUDE (earlier), as_mapped_usd / month_count / nullif(earlier, 0) AS step,
    coalesce(calendar_year = 2022 AND (step > 2 OR step < 0.5), false) AS is_break
FROM years LEFT JOIN shifted USING (hs6, flow_key, calendar_year)
