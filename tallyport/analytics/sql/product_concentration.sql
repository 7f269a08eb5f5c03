-- HHI and the top three's share from each product's sorted list of partner totals.
WITH lanes AS (
    SELECT calendar_year, flow_key, hs6, partner_code, sum(usd) AS total
    FROM {{official_bilateral}} JOIN dim_commodity USING (commodity_key)
    GROUP BY ALL
), markets AS (
    SELECT calendar_year, flow_key, hs6, sum(total) AS total_value_usd, count(*) AS partner_count,
        list(total ORDER BY total DESC) AS totals,
        first(partner_code ORDER BY total DESC, partner_code) AS top_partner_code
    FROM lanes
    GROUP BY ALL
)
SELECT * EXCLUDE (totals, top_partner_code),
    list_sum([(100 * t / nullif(total_value_usd, 0)) ^ 2 FOR t IN totals]) AS hhi_index,
    100 * list_sum([t FOR t IN totals IF t >= totals[:3][-1]]) / nullif(total_value_usd, 0)
        AS top3_pct,
    top_partner_code
FROM markets
