-- What the load would change.
SELECT date_key // 100 AS calendar_year, perspective_key, counterparty = '0' AS is_world,
    CASE WHEN f.trade_key IS NULL THEN 'NEW'
        WHEN f.primary_value_usd <> i.primary_value_usd THEN 'VALUE_REVISED'
        WHEN f.net_wgt_kg IS DISTINCT FROM i.net_wgt_kg OR f.qty IS DISTINCT FROM i.qty
            OR f.fob_value_usd IS DISTINCT FROM i.fob_value_usd
            OR f.cif_value_usd IS DISTINCT FROM i.cif_value_usd THEN 'DETAIL_REVISED'
        ELSE 'UNCHANGED' END AS change_type,
    count(*) AS cell_count,
    sum(i.primary_value_usd) - coalesce(sum(f.primary_value_usd), 0) AS net_change_usd
FROM {{incoming_trade}} i
LEFT JOIN fact_trade f USING (date_key, partner_key, commodity_key, flow_key, perspective_key)
GROUP BY ALL
