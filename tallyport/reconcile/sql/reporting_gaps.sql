-- Runs of months without official figures, found on a full calendar of every lane.
WITH reports AS (
    SELECT partner_key, commodity_key, if(perspective_key = 1, flow_key, 3 - flow_key) AS flow_key,
        date_key, perspective_key, primary_value_usd
    FROM fact_trade JOIN dim_partner USING (partner_key) JOIN dim_commodity USING (commodity_key)
    WHERE NOT is_aggregate AND date_key BETWEEN 201501 AND 202412
), calendar AS (
    SELECT *, ((2015 + n // 12) * 100 + n % 12 + 1)::INT AS date_key
    FROM (SELECT *, unnest(range(120)) AS n
        FROM (SELECT DISTINCT partner_key, commodity_key, flow_key FROM reports))
), months AS (
    SELECT partner_key, commodity_key, flow_key, date_key, n, sum(primary_value_usd) AS value,
        if(count(perspective_key) = 0, 'NO_DATA', 'MIRROR_ONLY') AS gap_type
    FROM calendar LEFT JOIN reports USING (partner_key, commodity_key, flow_key, date_key)
    GROUP BY partner_key, commodity_key, flow_key, date_key, n
    HAVING count(*) FILTER (perspective_key = 1) = 0
), runs AS (
    SELECT *, n - row_number()
        OVER (PARTITION BY partner_key, commodity_key, flow_key, gap_type ORDER BY n) AS run
    FROM months
)
SELECT partner_key, commodity_key, flow_key, min(date_key) AS first_date_key,
    max(date_key) AS last_date_key, gap_type, count(*)::INT AS month_count,
    sum(value)::DECIMAL(28, 3) AS mirror_value_usd
FROM runs GROUP BY partner_key, commodity_key, flow_key, gap_type, run
