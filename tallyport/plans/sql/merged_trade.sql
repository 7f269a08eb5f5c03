-- The trade fact after the load, with the partner code that each row was reported under.
WITH incoming AS {{incoming_trade}}
SELECT * EXCLUDE (counterparty) FROM incoming
UNION ALL BY NAME
SELECT * EXCLUDE (trade_key, reporter_code, is_aggregate_partner, year, month)
FROM fact_trade
ANTI JOIN incoming USING (date_key, partner_key, commodity_key, flow_key, perspective_key)
