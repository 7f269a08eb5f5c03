-- Turnover and partners by agreement status and year.
SELECT if(has_fta, 'FTA', 'NON_FTA') AS fta_status, calendar_year, sum(usd) AS total_value_usd,
    count(DISTINCT partner_key) AS partner_count
FROM {{official_bilateral}}
GROUP BY ALL
