-- Home value v and mirror value m per cell, found by grouping rather than by a join.
SELECT date_key, partner_key, commodity_key,
    if(perspective_key = 1, flow_key, 3 - flow_key) AS flow_key,
    sum(primary_value_usd) FILTER (perspective_key = 1) AS v,
    sum(primary_value_usd) FILTER (perspective_key = 2) AS m,
    max(is_reported) FILTER (perspective_key = 2) AS mirror_is_reported,
    max(mirror_role) FILTER (perspective_key = 2) AS mirror_role
FROM fact_trade
WHERE NOT (perspective_key = 1 AND partner_code_src = '0')
GROUP BY 1, 2, 3, 4
