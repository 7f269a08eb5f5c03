-- Each partner's yearly balance and number of products.
SELECT calendar_year, partner_key, partner_name, region, has_fta, fta_name,
    sum(if(flow_key = 1, usd, 0)) AS export_value_usd,
    sum(if(flow_key = 2, usd, 0)) AS import_value_usd,
    sum(if(flow_key = 1, usd, -usd)) AS trade_balance_usd,
    count(DISTINCT commodity_key) AS commodity_diversity
FROM {{official_bilateral}}
GROUP BY ALL
