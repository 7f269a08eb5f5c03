-- Fisher links over the items of two consecutive years, chained one year at a time.
WITH RECURSIVE items AS (
    SELECT commodity_group, partner_key, commodity_key, flow_key,
        (date_key // 100)::INT AS calendar_year, sum(net_wgt_kg)::DOUBLE AS q,
        sum(primary_value_usd)::DOUBLE / sum(net_wgt_kg)::DOUBLE AS p
    FROM fact_trade JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
    WHERE perspective_key = 1 AND primary_value_usd > 0 AND net_wgt_kg > 0 AND NOT is_aggregate
    GROUP BY ALL
), links AS (
    SELECT n.commodity_group, n.flow_key, n.calendar_year, count(o.p) AS item_count,
        sqrt(sum(n.p * o.q) / sum(o.p * o.q) * sum(n.p * n.q) FILTER (o.p > 0) / sum(o.p * n.q))
            AS price_link,
        sum(n.p * n.q) FILTER (o.p > 0) / sum(o.p * o.q) / price_link AS volume_link
    FROM items n
    LEFT JOIN items o ON o.partner_key = n.partner_key AND o.commodity_key = n.commodity_key
        AND o.flow_key = n.flow_key AND o.calendar_year = n.calendar_year - 1
    GROUP BY n.commodity_group, n.flow_key, n.calendar_year
), chained AS (
    SELECT *, 100::DOUBLE AS price_index, 100::DOUBLE AS volume_index
    FROM links
    WHERE price_link IS NULL
    UNION ALL
    SELECT l.*, c.price_index * l.price_link, c.volume_index * l.volume_link
    FROM chained c
    JOIN links l ON l.commodity_group IS NOT DISTINCT FROM c.commodity_group
        AND l.flow_key = c.flow_key AND l.calendar_year = c.calendar_year + 1
    WHERE l.price_link IS NOT NULL
)
SELECT *, 100 * max(price_index) FILTER (flow_key = 1) OVER both_flows
    / max(price_index) FILTER (flow_key = 2) OVER both_flows AS terms_of_trade
FROM chained
WINDOW both_flows AS (PARTITION BY commodity_group, calendar_year)
