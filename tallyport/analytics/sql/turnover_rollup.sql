-- Turnover by year, partner and flow, and at each depth above that.
SELECT if(depth > 0, calendar_year, NULL) AS calendar_year,
    if(depth > 1, partner_name, NULL) AS partner_name, if(depth > 2, flow_key, NULL) AS flow_key,
    sum(usd) AS total_value_usd, count(*) AS record_count, (depth < 1)::INT AS is_all_years,
    (depth < 2)::INT AS is_all_partners, (depth < 3)::INT AS is_all_flows
FROM (SELECT *, unnest(range(4)) AS depth FROM {{official_bilateral}})
GROUP BY ALL
