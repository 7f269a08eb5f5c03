-- Partners by all-time turnover.
WITH totals AS (
    SELECT partner_name, sum(usd) AS total_value_usd FROM {{official_bilateral}} GROUP BY ALL
)
SELECT *, (ntile(4) OVER descending)::INT AS quartile,
    (percent_rank() OVER (ORDER BY total_value_usd))::DECIMAL(38, 12)::DECIMAL(5, 4)
        AS percentile_rank,
    sum(total_value_usd) OVER descending AS cumulative_value_usd,
    (100 * cumulative_value_usd / (SELECT nullif(sum(total_value_usd), 0) FROM totals))
        ::DECIMAL(38, 12)::DECIMAL(28, 2) AS cumulative_pct
FROM totals
WINDOW descending AS (ORDER BY total_value_usd DESC, partner_name)
