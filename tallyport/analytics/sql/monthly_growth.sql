-- Growth against exactly one and twelve months before, on a full calendar.
WITH totals AS (
    SELECT commodity_key, flow_key, (calendar_year - 2015) * 12 + date_key % 100 - 1 AS step,
        sum(usd) AS total
    FROM {{official_bilateral}}
    GROUP BY ALL
), calendar AS (
    SELECT *
    FROM (SELECT *, unnest(range(120)) AS step
        FROM (SELECT DISTINCT commodity_key, flow_key FROM totals))
    LEFT JOIN totals USING (commodity_key, flow_key, step)
)
SELECT commodity_key, flow_key, (201501 + step // 12 * 100 + step % 12)::INT AS date_key,
    c.total AS value_usd, 100 * (c.total - m.total) / nullif(m.total, 0) AS mom_pct,
    100 * (c.total - y.total) / nullif(y.total, 0) AS yoy_pct,
    sum(c.total) OVER (PARTITION BY commodity_key, flow_key, step // 12 ORDER BY step)
        AS ytd_value_usd
FROM calendar c
LEFT JOIN (SELECT * REPLACE (step + 1 AS step) FROM calendar) m
    USING (commodity_key, flow_key, step)
LEFT JOIN (SELECT * REPLACE (step + 12 AS step) FROM calendar) y
    USING (commodity_key, flow_key, step)
