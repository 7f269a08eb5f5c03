-- Each version of each partner, with the official trade of its months.
SELECT m.partner_key, version, partner_name, preferential, valid_from, valid_to, is_current,
    count(trade_key) AS record_count,
    coalesce(sum(primary_value_usd), 0)::DECIMAL(28, 3) AS total_value_usd
FROM {{partner_months}} m
LEFT JOIN fact_trade f
    ON f.partner_key = m.partner_key AND date_key = month_key AND perspective_key = 1
GROUP BY ALL
