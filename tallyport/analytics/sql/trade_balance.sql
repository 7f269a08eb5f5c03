-- The yearly balance with each partner, against the one before.
WITH years AS (
    SELECT calendar_year, partner_name, sum(if(flow_key = 1, usd, 0)) AS sold,
        sum(if(flow_key = 2, usd, 0)) AS bought
    FROM {{official_bilateral}}
    GROUP BY ALL
)
SELECT y.calendar_year, y.partner_name, (y.sold * 0.000001)::DECIMAL(28, 2) AS export_mil_usd,
    (y.bought * 0.000001)::DECIMAL(28, 2) AS import_mil_usd,
    ((y.sold - y.bought) * 0.000001)::DECIMAL(28, 2) AS balance_mil_usd,
    ['DEFICIT', 'BALANCED', 'SURPLUS'][sign(y.sold - y.bought) + 2] AS balance_status,
    e.sold - e.bought AS prev_year_balance,
    if(y.sold - y.bought > coalesce(prev_year_balance, 0), 'IMPROVED', 'DECLINED') AS trend_vs_prev
FROM years y
ASOF LEFT JOIN years e ON e.partner_name = y.partner_name AND e.calendar_year < y.calendar_year
