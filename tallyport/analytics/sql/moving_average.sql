-- The mean of each year and its neighbours.
SELECT calendar_year, partner_name, flow_key, total AS annual_value_usd,
    (list_sum([earlier, total, later]) / list_count([earlier, total, later]))
        ::DECIMAL(38, 6)::DECIMAL(28, 0) AS moving_avg_3yr,
    total - moving_avg_3yr AS deviation_from_trend
FROM {{partner_years}}
