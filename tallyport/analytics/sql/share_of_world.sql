-- Each partner's share of the reported World total.
WITH totals AS (
    SELECT calendar_year, flow_key, commodity_key, partner_key, partner_code, is_aggregate,
        sum(usd) AS total
    FROM {{official_reports}} JOIN dim_partner USING (partner_key)
    GROUP BY ALL
)
SELECT calendar_year, flow_key, commodity_key, p.partner_key, p.total AS partner_value_usd,
    w.total AS world_value_usd, 100 * p.total / nullif(w.total, 0) AS share_pct
FROM totals p
LEFT JOIN (FROM totals WHERE partner_code = '0') w USING (calendar_year, flow_key, commodity_key)
WHERE NOT p.is_aggregate
