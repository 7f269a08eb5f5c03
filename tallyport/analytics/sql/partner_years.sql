-- The official total per year, partner name and flow, with its neighbours in the series.
SELECT *, lag(total) OVER series AS earlier, lead(total) OVER series AS later
FROM (
    SELECT calendar_year, partner_name, flow_key, sum(usd) AS total
    FROM {{official_bilateral}}
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY partner_name, flow_key ORDER BY calendar_year)
