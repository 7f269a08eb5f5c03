-- Each product group's yearly share and rank, against its nearest earlier year.
WITH totals AS (
    SELECT calendar_year, commodity_group, sum(usd) AS total
    FROM {{official_reports}} JOIN dim_commodity USING (commodity_key)
    GROUP BY ALL
), ranked AS (
    SELECT *,
        (SELECT sum(total) FROM totals o WHERE o.calendar_year = t.calendar_year) AS whole,
        (SELECT 1 + count(*) FROM totals o
            WHERE o.calendar_year = t.calendar_year AND o.total > t.total)::INT AS group_rank
    FROM totals t
), compared AS (
    SELECT *, (
        SELECT arg_max(group_rank, calendar_year) FROM ranked e
        WHERE e.commodity_group IS NOT DISTINCT FROM r.commodity_group
            AND e.calendar_year < r.calendar_year
    ) AS prev_year_rank
    FROM ranked r
)
SELECT calendar_year, commodity_group, (total * 0.000001)::DECIMAL(28, 2) AS value_mil_usd,
    (100 * total / nullif(whole, 0))::DECIMAL(38, 12)::DECIMAL(28, 2) AS market_share_pct,
    group_rank, prev_year_rank,
    CASE sign(group_rank - prev_year_rank) WHEN -1 THEN 'UP' WHEN 1 THEN 'DOWN' ELSE 'SAME' END
        AS rank_trend
FROM compared
