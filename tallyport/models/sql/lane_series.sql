-- The level and gap series of each lane that are long enough to be cut.
WITH months AS (
    SELECT partner_key, commodity_key, if(perspective_key = 1, flow_key, 3 - flow_key) AS home_flow,
        date_key, (sum(primary_value_usd) FILTER (perspective_key = 1))::DOUBLE AS v,
        (sum(primary_value_usd) FILTER (perspective_key = 2))::DOUBLE AS m
    FROM (SELECT * FROM fact_trade UNION ALL BY NAME SELECT * FROM extra_trade)
    JOIN dim_partner USING (partner_key)
    WHERE NOT is_aggregate
    GROUP BY ALL
)
SELECT partner_key, commodity_key, home_flow AS flow_key, measure,
    list(date_key ORDER BY date_key) AS dates, list(ln(value) ORDER BY date_key) AS points
FROM (
    SELECT *, 'LEVEL' AS measure, v AS value FROM months WHERE v > 0
    UNION ALL SELECT *, 'GAP', m / v FROM months WHERE v > 0 AND m > 0)
GROUP BY ALL
HAVING count(*) >= 12
