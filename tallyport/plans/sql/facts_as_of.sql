-- Each trade fact with the version of its partner that was valid in its month.
SELECT f.partner_key, f.* EXCLUDE (partner_key), m.* EXCLUDE (partner_key, month_key)
FROM fact_trade f
LEFT JOIN {{partner_months}} m ON f.partner_key = m.partner_key AND date_key = month_key
